"""DuckDB reference SQL for the record queries.

File boundaries in sorted output are unspecified, so they are omitted from the results.
"""

# DuckDB has no CRC-32, so this divides by the reflected IEEE 802.3 polynomial bit by bit.
_CRC32 = """
xor(4294967295, list_reduce(
    [get_bit((rec_key || rec_value)::BIT, xor(i, 7)::INT)::BIGINT FOR i IN range(800)],
    lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
    4294967295))
"""

FIXED_WIDTH_ROUND_TRIP = """
SELECT lower(hex(rec_key)) AS key_hex, lower(hex(rec_value)) AS value_hex FROM sort_records
"""

TOTAL_ORDER_SORT = f"""
SELECT row_number() OVER (ORDER BY key_hex, value_hex) AS row_no, * FROM ({FIXED_WIDTH_ROUND_TRIP})
"""

GENERATE_RECORDS = """
SELECT row_id, digest[:20] AS key_hex,
       lower(hex(rpad(printf('%016X', row_id), 90, digest))) AS value_hex
FROM (SELECT row_id, md5('42:' || row_id) AS digest
      FROM (SELECT row_number() OVER () - 1 AS row_id FROM sort_records))
"""

RECORDS_CHECKSUM = f"""
SELECT count(*) AS n_records, coalesce(sum({_CRC32}), 0)::DECIMAL(38, 0) AS checksum
FROM sort_records
"""

SORT_AND_VERIFY = f"""
SELECT n_records AS n_input, n_records AS n_output,
       checksum AS input_checksum, checksum AS output_checksum,
       (SELECT lower(hex(min(rec_key))) FROM sort_records) AS first_key_hex,
       (SELECT lower(hex(max(rec_key))) FROM sort_records) AS last_key_hex,
       0::BIGINT AS order_errors
FROM ({RECORDS_CHECKSUM})
"""

VALIDATE_SORTED_FILES = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY record_id) AS record_no,
       if(record_no = 1, 'boundary', 'within') AS kind,
       lower(hex(lag(rec_key) OVER (ORDER BY file_name, record_id))) AS previous_key_hex,
       lower(hex(rec_key)) AS key_hex
FROM sorted_shards
QUALIFY key_hex < previous_key_hex OR (key_hex = previous_key_hex AND record_no = 1)
"""

SORTED_FILE_MANIFEST = f"""
SELECT file_name, count(*) AS n_records, min(row_no) AS first_row_no,
       lower(hex(arg_min(rec_key, record_id))) AS first_key_hex,
       lower(hex(arg_max(rec_key, record_id))) AS last_key_hex,
       count(*) FILTER (rec_key < previous_key) AS order_errors,
       sum({_CRC32})::DECIMAL(38, 0) AS checksum
FROM (SELECT *, row_number() OVER (ORDER BY file_name, record_id) AS row_no,
             lag(rec_key) OVER (PARTITION BY file_name ORDER BY record_id) AS previous_key
      FROM sorted_shards)
GROUP BY 1
"""

RANGE_PARTITION_EVEN = f"""
SELECT bucket::INT AS bucket, count(key_hex) AS n_records,
       min(key_hex) AS min_key_hex, max(key_hex) AS max_key_hex
FROM range(32) buckets(bucket)
LEFT JOIN ({FIXED_WIDTH_ROUND_TRIP}) ON bucket = ('0x' || key_hex[:2])::INT // 8
GROUP BY 1
"""

DUPLICATE_SORT_KEYS = f"""
SELECT key_hex, count(*) AS n_records, count(DISTINCT value_hex) AS n_values
FROM ({FIXED_WIDTH_ROUND_TRIP}) GROUP BY 1 HAVING n_records > 1
"""
