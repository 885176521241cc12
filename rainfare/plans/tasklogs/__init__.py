"""Job history log analysis: task timings for batch jobs, and where time was lost.

A log is a table of ``job_id``, ``line_id`` and ``line_text``, with lines such as
``MapAttempt TASKID="t7" START_TIME="1700000000123"``. If lines conflict, the last one is used.
"""
