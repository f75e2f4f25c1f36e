"""Reference SQL (DuckDB dialect) for the ingestion jobs."""

# Exchange frames: parsed objects, trade flag, missing keys (absent or JSON null), number text check.
_FRAMES_CTE = r"""
_f AS (
    SELECT conn_id, seq, received_at, frame,
           CASE WHEN json_valid(frame) THEN CASE WHEN json_type(frame) = 'OBJECT' THEN frame END END AS j
    FROM exchange_frames
), frames AS (
    SELECT *, coalesce(json_extract_string(j, '$.e') = 'trade', false) AS is_trade,
           (coalesce(json_type(j, '$.s'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.t'), 'NULL') = 'NULL'
            OR coalesce(json_type(j, '$.p'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.q'), 'NULL') = 'NULL'
            OR coalesce(json_type(j, '$.m'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.T'), 'NULL') = 'NULL'
            OR coalesce(json_type(j, '$.E'), 'NULL') = 'NULL') AS missing,
           NOT (coalesce(regexp_full_match(json_extract_string(j, '$.p'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
                AND coalesce(regexp_full_match(json_extract_string(j, '$.q'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)) AS bad
    FROM _f
), frame_trades AS (
    SELECT json_extract_string(j, '$.s') AS symbol,
           TRY_CAST(json_extract_string(j, '$.t') AS BIGINT) AS trade_id,
           CAST(json_extract_string(j, '$.p') AS DOUBLE) AS price,
           CAST(json_extract_string(j, '$.q') AS DOUBLE) AS quantity,
           TRY_CAST(json_extract_string(j, '$.m') AS BOOLEAN) AS buyer_market_maker,
           TRY_CAST(json_extract_string(j, '$.T') AS BIGINT) AS trade_time,
           TRY_CAST(json_extract_string(j, '$.E') AS BIGINT) AS event_time
    FROM frames WHERE is_trade AND NOT missing AND NOT bad
)
"""

FRAME_REJECTS_SQL = "WITH " + _FRAMES_CTE + """
SELECT conn_id, seq,
       CASE WHEN j IS NULL THEN 'unparsable' WHEN missing THEN 'missing_field' ELSE 'bad_number' END AS reason
FROM frames WHERE j IS NULL OR (is_trade AND (missing OR bad))
"""

FRAME_CANDLES_SQL = "WITH " + _FRAMES_CTE + """
SELECT epoch_ms(trade_time - (trade_time % 60000)) AS window_start,
       epoch_ms(trade_time - (trade_time % 60000) + 60000) AS window_end, symbol,
       first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY trade_time, trade_id) AS close_price,
       sum(quantity) AS volume, count(*) AS trade_count,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM frame_trades GROUP BY ALL
"""

# Market responses: one row per element of usable arrays, with completeness and typed values.
_REQUIRED = "['id', 'name', 'current_price', 'market_cap', 'market_cap_rank', 'total_volume', 'high_24h', 'low_24h', 'circulating_supply']"


def _num(field: str, kind: str = "DOUBLE") -> str:
    allowed = "('BIGINT', 'UBIGINT')" if kind == "INTEGER" else "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (f"CASE WHEN json_type(x, '$.{field}') IN {allowed} "
            f"THEN CAST(json_extract(x, '$.{field}') AS {kind}) END AS {field}")


ELEMENTS_CTE = """
_r AS (
    SELECT row_number() OVER () AS rid, poll_id, polled_at, http_status, body,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS arr
    FROM market_responses
), _e AS (
    SELECT rid, poll_id, polled_at, arr, unnest(range(json_array_length(arr)::BIGINT)) AS idx
    FROM _r WHERE http_status = 200 AND arr IS NOT NULL
), elements AS (
    SELECT rid, poll_id, polled_at, CAST(idx AS INTEGER) AS element_index, x,
           json_type(x) = 'OBJECT' AND list_has_all(json_keys(x), """ + _REQUIRED + """) AS complete
    FROM (SELECT *, json_extract(arr, '$[' || idx || ']') AS x FROM _e)
), snapshots AS (
    SELECT symbol, coin_id, name, current_price, market_cap, market_cap_rank, total_volume AS total_volume_24h,
           high_24h, low_24h, price_change_percentage_1h_in_currency, price_change_percentage_24h_in_currency,
           price_change_percentage_7d_in_currency, circulating_supply, polled_at
    FROM (
        SELECT c.symbol, CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN json_extract_string(x, '$.id') END AS coin_id,
               CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END AS name,
               """ + ",\n               ".join(
    [_num("current_price"), _num("market_cap"), _num("market_cap_rank", "INTEGER"), _num("total_volume"),
     _num("high_24h"), _num("low_24h"), _num("price_change_percentage_1h_in_currency"),
     _num("price_change_percentage_24h_in_currency"), _num("price_change_percentage_7d_in_currency"),
     _num("circulating_supply")]) + """,
               e.polled_at, e.rid, e.element_index
        FROM elements e JOIN asset_catalog c ON c.coin_id = json_extract_string(e.x, '$.id')
        WHERE e.complete AND json_type(e.x, '$.id') = 'VARCHAR'
    )
    QUALIFY row_number() OVER (PARTITION BY rid ORDER BY market_cap DESC NULLS LAST, coin_id, element_index) <= 10
)
"""

SNAPSHOTS_SQL = "WITH " + ELEMENTS_CTE + "SELECT * FROM snapshots"

RESPONSE_REJECTS_SQL = "WITH " + ELEMENTS_CTE + """
SELECT poll_id, polled_at, CAST(NULL AS INTEGER) AS element_index,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'unparsable' END AS reason
FROM _r WHERE http_status <> 200 OR arr IS NULL
UNION ALL
SELECT poll_id, polled_at, element_index, 'missing_key' AS reason FROM elements WHERE NOT complete
"""

# Forum posts of the tracked communities and their keyword tags.  Lower-casing
# follows Unicode full case mapping, where capital dotted I (U+0130) becomes
# "i" followed by a combining dot (U+0307); DuckDB's lower() maps it to "i".
_POSTS_CTE = """
_p AS (
    SELECT row_number() OVER () AS rid, *,
           lower(replace(title, chr(304), 'i' || chr(775))) || ' '
           || lower(replace(coalesce(selftext, ''), chr(304), 'i' || chr(775))) AS txt
    FROM {source}
    WHERE lower(subreddit) IN ('cryptocurrency', 'bitcoin', 'ethereum', 'solana') {since}
), _k AS (
    SELECT symbol, unnest(keywords) AS kw FROM asset_catalog WHERE keywords IS NOT NULL
), _t AS (
    SELECT rid, list_sort(list_distinct(list(symbol))) AS symbols
    FROM _p JOIN _k ON kw <> '' AND {match}
    GROUP BY rid
)
"""

_SUBSTRING = "contains(_p.txt, _k.kw)"
_WHOLE_WORD = "regexp_matches(_p.txt, '(^|[^A-Za-z0-9])' || _k.kw || '([^A-Za-z0-9]|$)')"

POST_RECORDS_SQL = "WITH " + _POSTS_CTE.format(source="forum_posts", since="AND created_utc >= 0",
                                                match=_SUBSTRING) + """
SELECT s.symbol, id AS post_id, subreddit, title, score, upvote_ratio, num_comments, symbols, url,
       CAST(trunc(created_utc) AS BIGINT) AS created_utc,
       (SELECT epoch_ms(max(fetched_at)) FROM forum_posts) AS ingested_at
FROM _p JOIN _t USING (rid), unnest(_t.symbols) AS s(symbol)
"""

WHOLE_WORD_TAGS_SQL = "WITH " + _POSTS_CTE.format(source="forum_posts", since="", match=_WHOLE_WORD) + """
SELECT id AS post_id, symbols FROM _p JOIN _t USING (rid)
"""

LATEST_POSTS_SQL = """
SELECT id, subreddit, title, selftext, score, upvote_ratio, num_comments, url, created_utc, fetched_at,
       count(*) OVER (PARTITION BY id) AS versions
FROM forum_posts
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY fetched_at DESC NULLS LAST, score DESC NULLS LAST, num_comments DESC NULLS LAST,
             created_utc DESC NULLS LAST, upvote_ratio DESC NULLS LAST,
             md5(concat_ws(chr(1), subreddit, title, coalesce(selftext, chr(2)), url)) DESC NULLS LAST) = 1
"""

MENTIONS_HOURLY_SQL = "WITH latest AS (" + LATEST_POSTS_SQL + "), " + _POSTS_CTE.format(
    source="latest", since="", match=_SUBSTRING) + """
SELECT s.symbol, to_timestamp(floor(created_utc / 3600) * 3600)::TIMESTAMP AS hour, count(DISTINCT id) AS posts,
       sum(score) AS total_score, sum(num_comments) AS total_comments
FROM _p JOIN _t USING (rid), unnest(_t.symbols) AS s(symbol)
GROUP BY ALL
"""
