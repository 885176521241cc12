"""DuckDB reference SQL for the count queries."""

WORDS = r"""
SELECT * FROM (SELECT lang, unnest(regexp_split_to_array(text, '[ \t\n\r\f]')) AS word
               FROM documents)
WHERE word <> ''
"""

WORD_COUNT = f"SELECT word, count(*) AS n FROM ({WORDS}) GROUP BY 1"

WORD_LENGTH_STATS = f"""
SELECT count(*) AS n_words, avg(length(word)) AS mean_length,
       median(length(word)::DOUBLE) AS median_length, stddev_pop(length(word)) AS stddev_length
FROM ({WORDS})
"""

PAGE_VIEW_COUNT = (
    "SELECT url, count(*) AS views FROM page_hits WHERE url IS NOT NULL GROUP BY 1"
)

DAILY_PAGE_VIEWS = """
SELECT hit_at::DATE AS hit_date, url, count(*) AS views, max(hit_at) AS last_hit_at
FROM page_hits WHERE url IS NOT NULL AND hit_at IS NOT NULL GROUP BY 1, 2
"""

TOP_PAGES_PER_DAY = f"""
SELECT hit_date, (row_number() OVER (PARTITION BY hit_date ORDER BY views DESC, url))::INT AS place,
       url, views, views / sum(views) OVER (PARTITION BY hit_date) AS share
FROM ({DAILY_PAGE_VIEWS}) QUALIFY place <= 10
"""

APPROX_HEAVY_PAGES = (
    f"SELECT * FROM ({PAGE_VIEW_COUNT}) QUALIFY 200 * views >= sum(views) OVER ()"
)
