"""Reference SQL (DuckDB dialect) stating what several jobs return.

The statements read the input tables registered as views under their own names and are
an independent, single-engine statement of the same rules; the tests run them with
DuckDB and compare the results with the Spark jobs. Shared common table expressions are
defined once below and combined into one statement per job.
"""

from __future__ import annotations

# -- fetch logs -----------------------------------------------------------------------
# Production attempts in replay order with their outcome, and the end of each successful
# load's validity: the next successful load of the same (requested_year, batch_id).
PRODUCTION_ATTEMPTS = """
prod_el AS (
    SELECT body_id, unnest(list_slice(json_extract(body, '$[*]'), 2, len(json_extract(body, '$[*]')))) AS e
    FROM production_bodies
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
),
prod_bad AS (
    SELECT DISTINCT body_id FROM prod_el
    WHERE (json_extract_string(e, '$.D1C') IS NOT NULL AND TRY_CAST(json_extract_string(e, '$.D1C') AS INTEGER) IS NULL)
       OR (json_extract_string(e, '$.D2C') IS NOT NULL AND TRY_CAST(json_extract_string(e, '$.D2C') AS INTEGER) IS NULL)
       OR (json_extract_string(e, '$.D3C') IS NOT NULL AND TRY_CAST(json_extract_string(e, '$.D3C') AS INTEGER) IS NULL)
       OR (json_extract_string(e, '$.D4C') IS NOT NULL AND TRY_CAST(json_extract_string(e, '$.D4C') AS INTEGER) IS NULL)
),
prod_att AS (
    SELECT b.body_id, b.requested_year, b.batch_id, b.fetched_at, b.http_status,
           CASE WHEN b.http_status <> 200 THEN 'http_status'
                WHEN b.body IS NULL THEN 'no_body'
                WHEN NOT json_valid(b.body) THEN 'invalid_json'
                WHEN x.body_id IS NOT NULL THEN 'bad_code' END AS reason
    FROM production_bodies b LEFT JOIN prod_bad x USING (body_id)
),
prod_ok AS (
    SELECT body_id, requested_year, batch_id, fetched_at,
           lead(fetched_at) OVER w AS next_at, lead(body_id) OVER w AS next_id
    FROM prod_att WHERE reason IS NULL
    WINDOW w AS (PARTITION BY requested_year, batch_id ORDER BY fetched_at, body_id)
),
prod_rows AS (
    SELECT o.body_id, o.next_at, o.next_id, o.next_id IS NULL AS is_current,
           TRY_CAST(json_extract_string(e, '$.D1C') AS INTEGER) AS municipality_id,
           json_extract_string(e, '$.D1N') AS municipality,
           TRY_CAST(json_extract_string(e, '$.D3C') AS INTEGER) AS year,
           TRY_CAST(json_extract_string(e, '$.D4C') AS INTEGER) AS crop_id,
           json_extract_string(e, '$.D4N') AS crop,
           TRY_CAST(json_extract_string(e, '$.D2C') AS INTEGER) AS variable_id,
           json_extract_string(e, '$.D2N') AS variable,
           json_extract_string(e, '$.MN') AS unit,
           TRY_CAST(json_extract_string(e, '$.V') AS DECIMAL(18,6)) AS value,
           json_extract_string(e, '$.V') AS value_text
    FROM prod_el JOIN prod_ok o USING (body_id)
)"""

WEATHER_ATTEMPTS = """
w_parsed AS (
    SELECT body_id, municipality_id, fetched_at, http_status, body,
           CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
                THEN from_json(json_extract(body, '$.daily'),
                     '{"time": ["VARCHAR"], "precipitation_sum": ["VARCHAR"], "et0_fao_evapotranspiration": ["VARCHAR"]}')
           END AS d
    FROM weather_bodies
),
w_att AS (
    SELECT body_id, municipality_id, fetched_at, http_status, d,
           CASE WHEN http_status <> 200 THEN 'http_status'
                WHEN body IS NULL THEN 'no_body'
                WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN coalesce(len(d.precipitation_sum), 0) < coalesce(len(d.time), 0)
                  OR coalesce(len(d.et0_fao_evapotranspiration), 0) < coalesce(len(d.time), 0) THEN 'short_array'
           END AS reason
    FROM w_parsed
),
w_ok AS (
    SELECT body_id, municipality_id, d,
           lead(fetched_at) OVER w AS next_at, lead(body_id) OVER w AS next_id
    FROM w_att WHERE reason IS NULL
    WINDOW w AS (PARTITION BY municipality_id ORDER BY fetched_at, body_id)
),
w_rows AS (
    SELECT body_id, next_at, next_id, next_id IS NULL AS is_current, municipality_id,
           TRY_CAST(d.time[i] AS DATE) AS date,
           TRY_CAST(d.precipitation_sum[i] AS DECIMAL(18,6)) AS rain_mm,
           TRY_CAST(d.et0_fao_evapotranspiration[i] AS DECIMAL(18,6)) AS et0_mm
    FROM (SELECT *, unnest(generate_series(1, coalesce(len(d.time), 0))) AS i FROM w_ok)
)"""

PRICE_ATTEMPTS = """
p_att AS (
    SELECT b.body_id, b.series_id, b.fetched_at, b.http_status, b.body, s.crop_id, s.kg_per_bag,
           CASE WHEN b.http_status <> 200 THEN 'http_status'
                WHEN b.body IS NULL THEN 'no_body'
                WHEN NOT json_valid(b.body) THEN 'invalid_json'
                WHEN s.series_id IS NULL THEN 'unknown_series' END AS reason
    FROM price_bodies b LEFT JOIN price_series s USING (series_id)
),
p_ok AS (
    SELECT body_id, series_id, crop_id, kg_per_bag, body,
           lead(fetched_at) OVER w AS next_at, lead(body_id) OVER w AS next_id
    FROM p_att WHERE reason IS NULL
    WINDOW w AS (PARTITION BY series_id ORDER BY fetched_at, body_id)
),
p_pts AS (
    SELECT body_id, series_id, crop_id, kg_per_bag, next_at, next_id,
           unnest(CAST(json_extract(body, '$.value[*]') AS JSON[])) AS p
    FROM p_ok
),
p_rows AS (
    SELECT body_id, next_at, next_id, next_id IS NULL AS is_current, series_id, crop_id,
           TRY_CAST(substr(json_extract_string(p, '$.VALDATA'), 1, 10) AS DATE) AS date,
           TRY_CAST(json_extract_string(p, '$.VALVALOR') AS DECIMAL(18,6)) AS price, kg_per_bag
    FROM p_pts
    WHERE year(TRY_CAST(substr(json_extract_string(p, '$.VALDATA'), 1, 10) AS DATE)) >= 2012
)"""

# -- mart: each key takes its rows from the load whose validity ended last -------------
FACTS = r"""
prod_keyed AS (
    SELECT *, max(struct_pack(a := coalesce(next_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
                              b := coalesce(next_id, 9223372036854775807)))
              OVER (PARTITION BY municipality_id, year, crop_id) AS last_end,
           struct_pack(a := coalesce(next_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
                       b := coalesce(next_id, 9223372036854775807)) AS row_end
    FROM prod_rows WHERE municipality_id IS NOT NULL AND year IS NOT NULL AND crop_id IS NOT NULL
),
fact_production AS (
    SELECT municipality_id, year, crop_id,
           max(value) FILTER (WHERE variable_id = 216) AS harvested_ha,
           max(value) FILTER (WHERE variable_id = 214) AS produced_t,
           max(value) FILTER (WHERE variable_id = 112) AS yield_kg_ha
    FROM prod_keyed WHERE row_end = last_end GROUP BY ALL
),
muni_names AS (
    SELECT municipality_id, regexp_replace(municipality, '\s*-\s*RS$', '') AS municipality,
           struct_pack(a := coalesce(next_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
                       b := coalesce(next_id, 9223372036854775807)) AS row_end
    FROM prod_rows WHERE municipality_id IS NOT NULL AND municipality IS NOT NULL
),
dim_municipality AS (
    SELECT municipality_id, max(municipality) AS municipality, 'RS' AS state
    FROM (SELECT *, max(row_end) OVER (PARTITION BY municipality_id) AS last_end FROM muni_names)
    WHERE row_end = last_end GROUP BY ALL
),
dim_crop AS (
    SELECT crop_id, max(crop) AS crop
    FROM (SELECT crop_id, crop, row_end, max(row_end) OVER (PARTITION BY crop_id) AS last_end
          FROM (SELECT crop_id, crop, struct_pack(a := coalesce(next_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
                                                  b := coalesce(next_id, 9223372036854775807)) AS row_end
                FROM prod_rows WHERE crop_id IS NOT NULL AND crop IS NOT NULL))
    WHERE row_end = last_end GROUP BY ALL
),
w_keyed AS (
    SELECT *, CASE WHEN month(date) >= 10 THEN year(date) + 1 WHEN month(date) <= 3 THEN year(date) END AS season,
           struct_pack(a := coalesce(next_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
                       b := coalesce(next_id, 9223372036854775807)) AS row_end
    FROM w_rows
),
fact_season_weather AS (
    SELECT municipality_id, CAST(season AS INTEGER) AS season,
           CAST(sum(rain_mm) AS DECIMAL(18,6)) AS season_rain_mm, CAST(sum(et0_mm) AS DECIMAL(18,6)) AS season_et0_mm
    FROM (SELECT *, max(row_end) OVER (PARTITION BY municipality_id, season) AS last_end
          FROM w_keyed WHERE season IS NOT NULL)
    WHERE row_end = last_end GROUP BY ALL
),
p_keyed AS (
    SELECT *, CAST(year(date) AS INTEGER) AS y, CAST(month(date) AS INTEGER) AS m,
           struct_pack(a := coalesce(next_at, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
                       b := coalesce(next_id, 9223372036854775807)) AS row_end
    FROM p_rows WHERE price IS NOT NULL AND crop_id IS NOT NULL
),
fact_monthly_price AS (
    SELECT crop_id, y AS year, m AS month,
           (2 * CAST(sum(price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) AS _scaled,
           max(kg_per_bag) AS kg_per_bag
    FROM (SELECT *, max(row_end) OVER (PARTITION BY crop_id, y, m) AS last_end FROM p_keyed)
    WHERE row_end = last_end GROUP BY ALL
),
production_view AS (
    SELECT f.year, f.municipality_id, d.municipality, d.state, f.crop_id, c.crop,
           f.harvested_ha, f.produced_t, f.yield_kg_ha
    FROM fact_production f JOIN dim_municipality d USING (municipality_id) JOIN dim_crop c USING (crop_id)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts)


READ_PRODUCTION_FEED = _with(PRODUCTION_ATTEMPTS) + """
SELECT municipality_id, municipality, year, crop_id, crop, variable_id, variable, unit, value
FROM prod_rows WHERE is_current"""

READ_WEATHER_FEED = _with(WEATHER_ATTEMPTS) + """
SELECT municipality_id, date, rain_mm, et0_mm FROM w_rows WHERE is_current"""

READ_PRICE_FEED = _with(PRICE_ATTEMPTS) + """
SELECT series_id, crop_id, date, price, kg_per_bag FROM p_rows WHERE is_current"""

PRODUCTION_FACT = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, FACTS) + """
SELECT * FROM fact_production"""

SEASON_WEATHER_FACT = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, FACTS) + """
SELECT * FROM fact_season_weather"""

# Mean price, half-up to 6 places, computed on scaled integers (DuckDB's decimal
# division and average return doubles).
MONTHLY_PRICE_FACT = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, FACTS) + """
SELECT crop_id, year, month, CAST(CAST(_scaled AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS price_per_bag, kg_per_bag
FROM fact_monthly_price"""

MUNICIPALITY_DIMENSION = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, FACTS) + """
SELECT municipality_id, municipality, state FROM dim_municipality"""

CROP_DIMENSION = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, FACTS) + """
SELECT crop_id, crop FROM dim_crop"""

PRODUCTION_VIEW = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, FACTS) + """
SELECT * FROM production_view"""

PRODUCTION_TREND = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, FACTS) + """
SELECT year, crop, CAST(sum(produced_t) AS DECIMAL(28,6)) AS produced_t FROM production_view GROUP BY ALL"""

REVENUE_PER_HECTARE = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, FACTS) + """
, priced AS (
    SELECT v.municipality_id, v.municipality, v.year, v.crop, v.crop_id, v.yield_kg_ha,
           p._scaled AS price_micro, p.kg_per_bag,
           CAST(v.yield_kg_ha * 1000000 AS HUGEINT) AS yield_micro
    FROM production_view v
    JOIN crop_codes c ON c.crop_id = v.crop_id AND c.harvest_month IS NOT NULL
    JOIN fact_monthly_price p ON p.crop_id = v.crop_id AND p.year = v.year AND p.month = c.harvest_month
    WHERE v.yield_kg_ha IS NOT NULL
)
SELECT municipality_id, municipality, year, crop, crop_id, yield_kg_ha,
       CAST(CAST(price_micro AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS harvest_price_per_bag, kg_per_bag,
       CAST(CAST((2 * yield_micro * price_micro + kg_per_bag * CAST(10000000000 AS HUGEINT))
                 // (2 * kg_per_bag * CAST(10000000000 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_per_ha
FROM priced"""

_EVENTS = r"""
ev AS (
    SELECT DISTINCT ON (event_id) *,
           coalesce(nullif(regexp_replace(split_part(forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), ''),
                    nullif(regexp_replace(peer, '^\s+|\s+$', '', 'g'), ''), 'unknown') AS client,
           DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day
    FROM edge_requests
)"""

LATE_ARRIVALS_REPORT = _with(_EVENTS) + """
SELECT service, day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(ts) > 600000000) AS late_events,
       max(epoch_us(logged_at) - epoch_us(ts)) / 1000000.0 AS max_delay_seconds
FROM ev GROUP BY ALL"""

TOOL_USAGE_DAILY = _with(_EVENTS) + """
SELECT day, tool, count(*) AS calls, count(DISTINCT client) AS distinct_clients,
       count(*) FILTER (WHERE authorized) AS authorized_calls
FROM ev WHERE tool IS NOT NULL GROUP BY ALL"""

TOP_CLIENTS_DAILY = _with(_EVENTS) + """
SELECT day, CAST(rank AS INTEGER) AS rank, client, requests FROM (
    SELECT day, client, count(*) AS requests,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, client) AS rank
    FROM ev GROUP BY day, client)
WHERE rank <= 10"""

CLIENT_SESSIONS = _with(_EVENTS) + """
, gaps AS (
    SELECT client, ts, CASE WHEN lag(ts) OVER (PARTITION BY client ORDER BY ts, event_id) IS NULL
                              OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY client ORDER BY ts, event_id)) >= 60000000
                            THEN 1 ELSE 0 END AS new_session, event_id
    FROM ev
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY client ORDER BY ts, event_id) AS session FROM gaps
)
SELECT client, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
FROM numbered GROUP BY client, session"""

WEATHER_GAPS = _with(WEATHER_ATTEMPTS) + """
, s AS (
    SELECT *, CASE WHEN month(date) >= 10 THEN year(date) + 1 WHEN month(date) <= 3 THEN year(date) END AS season
    FROM w_rows WHERE is_current
)
SELECT municipality_id, CAST(season AS INTEGER) AS season, count(DISTINCT date) AS days_present,
       CAST(make_date(CAST(season AS INTEGER), 3, 31) - make_date(CAST(season AS INTEGER) - 1, 10, 1) + 1 AS INTEGER) AS expected_days,
       count(*) AS rows, count(*) FILTER (WHERE rain_mm IS NULL) AS rain_nulls,
       count(*) FILTER (WHERE et0_mm IS NULL) AS et0_nulls
FROM s WHERE season IS NOT NULL GROUP BY ALL"""

PRICE_GAPS = _with(PRICE_ATTEMPTS) + """
SELECT series_id, CAST(year(date) AS INTEGER) AS year, count(*) AS points,
       count(DISTINCT month(date)) FILTER (WHERE price IS NOT NULL) AS months_priced,
       count(*) FILTER (WHERE price IS NULL) AS null_prices,
       count(*) - count(DISTINCT month(date)) AS extra_points
FROM p_rows WHERE is_current GROUP BY ALL"""

DUPLICATE_MEASURES = _with(PRODUCTION_ATTEMPTS) + """
SELECT municipality_id, year, crop_id, variable_id, count(*) AS rows, count(DISTINCT value) AS distinct_values,
       max(value) AS max_value, min(value) AS min_value
FROM prod_rows WHERE is_current GROUP BY ALL HAVING count(*) > 1"""

BY_QUERY = {
    "refresh_production": PRODUCTION_FACT,
    "refresh_weather": SEASON_WEATHER_FACT,
    "refresh_prices": MONTHLY_PRICE_FACT,
    "municipality_dimension": MUNICIPALITY_DIMENSION,
    "crop_dimension": CROP_DIMENSION,
    "production_view": PRODUCTION_VIEW,
    "production_trend": PRODUCTION_TREND,
    "revenue_per_hectare": REVENUE_PER_HECTARE,
    "late_arrivals_report": LATE_ARRIVALS_REPORT,
    "tool_usage_daily": TOOL_USAGE_DAILY,
    "top_clients_daily": TOP_CLIENTS_DAILY,
    "client_sessions": CLIENT_SESSIONS,
}


_ALL = (PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, FACTS)
_VIEWS = r"""
season_weather_view AS (
    SELECT f.municipality_id, d.municipality, f.season, f.season_rain_mm, f.season_et0_mm
    FROM fact_season_weather f JOIN dim_municipality d USING (municipality_id)
),
monthly_price_view AS (
    SELECT p.crop_id, c.crop, p.year, p.month, p._scaled AS price_micro, p.kg_per_bag
    FROM fact_monthly_price p JOIN dim_crop c USING (crop_id)
)"""

SEASON_WEATHER_VIEW = _with(*_ALL, _VIEWS) + """
SELECT * FROM season_weather_view"""

MONTHLY_PRICE_VIEW = _with(*_ALL, _VIEWS) + """
SELECT crop_id, crop, year, month, CAST(CAST(price_micro AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS price_per_bag,
       kg_per_bag
FROM monthly_price_view"""

RAIN_VS_YIELD = _with(*_ALL, _VIEWS) + """
SELECT s.municipality_id, s.municipality, s.season AS year, s.season_rain_mm, f.yield_kg_ha
FROM season_weather_view s JOIN fact_production f ON f.municipality_id = s.municipality_id
     AND f.year = s.season AND f.crop_id = 40124"""

# Mean of 6-place prices over years, half-up to cents, on scaled integers.
PRICE_SEASONALITY = _with(*_ALL, _VIEWS) + """
SELECT crop_id, crop, month,
       CAST(CAST((2 * sum(price_micro) + count(*) * 10000) // (2 * count(*) * 10000) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) AS mean_price_per_bag
FROM monthly_price_view GROUP BY ALL"""

YIELD_TREND = _with(*_ALL) + """
SELECT year, crop, avg(CAST(yield_kg_ha AS DOUBLE)) AS yield_kg_ha
FROM production_view WHERE yield_kg_ha IS NOT NULL GROUP BY ALL"""

LATEST_YEAR_PRODUCTION = _with(*_ALL) + """
SELECT * FROM production_view WHERE year = (SELECT max(year) FROM production_view)"""

TOP_PRODUCERS = _with(*_ALL) + """
SELECT municipality, CAST(sum(produced_t) AS DECIMAL(28,6)) AS produced_t
FROM production_view
WHERE year = (SELECT max(year) FROM production_view)
  AND crop = (SELECT crop FROM dim_crop WHERE crop_id = 40124) AND produced_t IS NOT NULL
GROUP BY municipality ORDER BY produced_t DESC, municipality LIMIT 10"""

# produced x 1000 / area, half-up to 2 places, on 6-place scaled integers.
STATE_YIELD = _with(*_ALL) + """
, agg AS (
    SELECT crop_id, year, count(*) AS municipalities,
           CAST(sum(harvested_ha) AS DECIMAL(28,6)) AS area_ha, CAST(sum(produced_t) AS DECIMAL(28,6)) AS produced_t
    FROM fact_production WHERE harvested_ha IS NOT NULL AND produced_t IS NOT NULL GROUP BY ALL
)
SELECT crop_id, year, municipalities, area_ha, produced_t,
       CASE WHEN area_ha <> 0 THEN CAST(CAST(
           (2 * CAST(produced_t * 1000000 AS HUGEINT) * 100000 + CAST(area_ha * 1000000 AS HUGEINT))
           // (2 * CAST(area_ha * 1000000 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS yield_kg_ha
FROM agg"""

MEASURE_CODE_CENSUS = _with(PRODUCTION_ATTEMPTS) + """
SELECT year, coalesce(value_text, 'null') AS code, count(*) AS elements
FROM prod_rows WHERE is_current AND value IS NULL GROUP BY ALL"""

NAME_VARIANTS = _with(PRODUCTION_ATTEMPTS) + r"""
SELECT municipality_id, count(DISTINCT municipality) AS spellings,
       count(DISTINCT regexp_replace(municipality, '\s*-\s*RS$', '')) AS cleaned_names,
       CASE WHEN count(DISTINCT regexp_replace(municipality, '\s*-\s*RS$', '')) = 1
            THEN max(regexp_replace(municipality, '\s*-\s*RS$', '')) END AS cleaned_name
FROM prod_rows WHERE is_current AND municipality_id IS NOT NULL
GROUP BY municipality_id HAVING count(DISTINCT municipality) > 1"""

BY_QUERY.update({
    "season_weather_view": SEASON_WEATHER_VIEW,
    "monthly_price_view": MONTHLY_PRICE_VIEW,
    "rain_vs_yield": RAIN_VS_YIELD,
    "price_seasonality": PRICE_SEASONALITY,
    "yield_trend": YIELD_TREND,
    "latest_year_production": LATEST_YEAR_PRODUCTION,
    "top_producers": TOP_PRODUCERS,
    "state_yield": STATE_YIELD,
})


_REPORT = r"""
report AS (
    SELECT 'production' AS feed, a.body_id, concat(a.requested_year, '/', a.batch_id) AS slice,
           CASE WHEN a.reason IS NULL THEN 'loaded' ELSE 'failed' END AS outcome,
           CASE WHEN a.reason IS NULL THEN coalesce(n.rows, 0) ELSE 0 END AS rows_loaded,
           a.http_status, a.reason
    FROM prod_att a LEFT JOIN (SELECT body_id, count(*) AS rows FROM prod_el GROUP BY body_id) n USING (body_id)
    UNION ALL
    SELECT 'weather', body_id, CAST(municipality_id AS VARCHAR),
           CASE WHEN reason IS NULL THEN 'loaded' ELSE 'failed' END,
           CASE WHEN reason IS NULL THEN coalesce(len(d.time), 0) ELSE 0 END, http_status, reason
    FROM w_att
    UNION ALL
    SELECT 'prices', a.body_id, a.series_id, CASE WHEN a.reason IS NULL THEN 'loaded' ELSE 'failed' END,
           CASE WHEN a.reason IS NULL THEN coalesce(n.rows, 0) ELSE 0 END, a.http_status, a.reason
    FROM p_att a LEFT JOIN (SELECT body_id, count(*) AS rows FROM p_rows GROUP BY body_id) n USING (body_id)
)"""

REFRESH_REPORT = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, _REPORT) + """
SELECT feed, body_id, slice, outcome, CAST(rows_loaded AS BIGINT) AS rows_loaded FROM report"""

QUARANTINE = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS, _REPORT) + """
SELECT feed, body_id, http_status, reason FROM report WHERE reason IS NOT NULL"""

BY_QUERY.update({
    "refresh_warehouse": REFRESH_REPORT,
})


_REVENUE = r"""
priced AS (
    SELECT v.municipality_id, v.municipality, v.year, v.crop, v.crop_id, v.yield_kg_ha,
           p._scaled AS price_micro, p.kg_per_bag, CAST(v.yield_kg_ha * 1000000 AS HUGEINT) AS yield_micro
    FROM production_view v
    JOIN crop_codes c ON c.crop_id = v.crop_id AND c.harvest_month IS NOT NULL
    JOIN fact_monthly_price p ON p.crop_id = v.crop_id AND p.year = v.year AND p.month = c.harvest_month
    WHERE v.yield_kg_ha IS NOT NULL
),
revenue AS (
    SELECT *, (2 * yield_micro * price_micro + kg_per_bag * CAST(10000000000 AS HUGEINT))
              // (2 * kg_per_bag * CAST(10000000000 AS HUGEINT)) AS revenue_cents
    FROM priced
)"""

CHECK_CONSTRAINTS = _with(PRODUCTION_ATTEMPTS) + r"""
, raw AS (SELECT * FROM prod_rows WHERE is_current)
SELECT 'municipality_names' AS rule, municipality_id AS code,
       count(DISTINCT regexp_replace(municipality, '\s*-\s*RS$', '')) AS names, count(*) AS rows
FROM raw WHERE municipality_id IS NOT NULL GROUP BY municipality_id
HAVING count(DISTINCT regexp_replace(municipality, '\s*-\s*RS$', '')) > 1
UNION ALL
SELECT 'crop_names', crop_id, count(DISTINCT crop), count(*)
FROM raw WHERE crop_id IS NOT NULL GROUP BY crop_id HAVING count(DISTINCT crop) > 1
UNION ALL
SELECT 'null_key', CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), count(*)
FROM raw WHERE municipality_id IS NULL OR year IS NULL OR crop_id IS NULL HAVING count(*) > 0"""

CHECK_FOREIGN_KEYS = _with(PRODUCTION_ATTEMPTS, WEATHER_ATTEMPTS, PRICE_ATTEMPTS) + """
SELECT 'season_weather' AS fact, municipality_id AS code, count(*) AS rows
FROM w_rows WHERE is_current AND (month(date) >= 10 OR month(date) <= 3)
  AND municipality_id NOT IN (SELECT municipality_id FROM prod_rows WHERE is_current AND municipality_id IS NOT NULL)
GROUP BY municipality_id
UNION ALL
SELECT 'monthly_price', crop_id, count(*)
FROM p_rows WHERE is_current AND price IS NOT NULL
  AND crop_id NOT IN (SELECT crop_id FROM prod_rows WHERE is_current AND crop_id IS NOT NULL)
GROUP BY crop_id"""

CROP_AREA_SHARE = _with(*_ALL) + """
SELECT municipality_id, year, crop_id, CAST(harvested_ha AS DOUBLE) AS harvested_ha,
       CASE WHEN sum(harvested_ha) OVER (PARTITION BY municipality_id, year) <> 0
            THEN CAST(harvested_ha AS DOUBLE) / CAST(sum(harvested_ha) OVER (PARTITION BY municipality_id, year) AS DOUBLE)
       END AS share
FROM fact_production WHERE harvested_ha IS NOT NULL"""

PRICE_VOLATILITY = _with(*_ALL) + """
SELECT crop_id, year, count(*) AS months, avg(_scaled / 1000000.0) AS mean_price,
       CASE WHEN count(*) >= 2 AND avg(_scaled / 1000000.0) <> 0
            THEN stddev_samp(_scaled / 1000000.0) / avg(_scaled / 1000000.0) END AS cv
FROM fact_monthly_price GROUP BY ALL"""

DROUGHT_YIELD_LOSS = _with(*_ALL) + """
, g AS (
    SELECT municipality_id, crop_id,
           max(CAST(yield_kg_ha AS DOUBLE)) FILTER (WHERE year = 2022) AS yield_y,
           avg(CAST(yield_kg_ha AS DOUBLE)) FILTER (WHERE year <> 2022) AS baseline,
           count(*) FILTER (WHERE year <> 2022) AS other_years
    FROM fact_production WHERE yield_kg_ha IS NOT NULL GROUP BY ALL
)
SELECT municipality_id, crop_id, yield_y, baseline,
       CASE WHEN baseline <> 0 THEN 100.0 * (1.0 - yield_y / baseline) END AS loss_pct, other_years
FROM g WHERE yield_y IS NOT NULL AND other_years >= 1"""

YIELD_ANOMALY = _with(*_ALL) + """
, r AS (SELECT municipality_id, crop_id, year, CAST(yield_kg_ha AS DOUBLE) AS y FROM fact_production
        WHERE yield_kg_ha IS NOT NULL),
s AS (SELECT municipality_id, crop_id, count(*) AS n, avg(y) AS mean_yield, stddev_samp(y) AS sd
      FROM r GROUP BY ALL)
SELECT r.municipality_id, r.crop_id, r.year, r.y AS yield_kg_ha, s.n, s.mean_yield,
       CASE WHEN s.n >= 3 THEN s.sd END AS sd_yield,
       CASE WHEN s.n >= 3 AND s.sd <> 0 THEN (r.y - s.mean_yield) / s.sd END AS z
FROM r JOIN s USING (municipality_id, crop_id)"""

PRICE_YEAR_OVER_YEAR = _with(*_ALL) + """
SELECT c.crop_id, c.year, c.month, c._scaled / 1000000.0 AS price_per_bag, p._scaled / 1000000.0 AS prev_price,
       CASE WHEN p._scaled <> 0 THEN (c._scaled / 1000000.0) / (p._scaled / 1000000.0) - 1.0 END AS change
FROM fact_monthly_price c
LEFT JOIN fact_monthly_price p ON p.crop_id = c.crop_id AND p.year = c.year - 1 AND p.month = c.month"""

REVENUE_TREND = _with(*_ALL, _REVENUE) + """
SELECT year, crop, CAST((2 * sum(revenue_cents) + count(*) * 100) // (2 * count(*) * 100) AS DECIMAL(18,0)) AS revenue_per_ha
FROM revenue GROUP BY ALL"""

REVENUE_RANK_BY_YEAR = _with(*_ALL, _REVENUE) + """
SELECT year, crop_id, CAST(rank AS INTEGER) AS rank, municipality_id,
       CAST(CAST(revenue_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_per_ha
FROM (SELECT *, row_number() OVER (PARTITION BY year, crop_id ORDER BY revenue_cents DESC, municipality_id) AS rank
      FROM revenue)
WHERE rank <= 10"""

ROLLING_RAIN_30D = _with(WEATHER_ATTEMPTS) + """
, days AS (SELECT municipality_id, date, sum(rain_mm) AS rain FROM w_rows WHERE is_current GROUP BY ALL)
SELECT municipality_id, date,
       CAST(sum(rain) OVER w AS DECIMAL(28,6)) AS rain_30d, CAST(count(*) OVER w AS INTEGER) AS days_30d
FROM days
WINDOW w AS (PARTITION BY municipality_id ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)"""

LOOKUP_PRODUCTION = _with(*_ALL) + """
SELECT year, municipality, crop, CAST(harvested_ha AS DOUBLE) AS harvested_ha, CAST(produced_t AS DOUBLE) AS produced_t,
       CAST(yield_kg_ha AS DOUBLE) AS yield_kg_ha
FROM production_view ORDER BY year, municipality, municipality_id, crop LIMIT 500"""

LOOKUP_SEASON_RAIN = _with(*_ALL, _VIEWS) + """
SELECT municipality, season, CAST(season_rain_mm AS DOUBLE) AS season_rain_mm, CAST(season_et0_mm AS DOUBLE) AS season_et0_mm
FROM season_weather_view WHERE season = 2022 ORDER BY municipality, municipality_id LIMIT 500"""

LOOKUP_PRICES = _with(*_ALL, _VIEWS) + """
SELECT crop, year, month, price_micro / 1000000.0 AS price_per_bag, kg_per_bag
FROM monthly_price_view WHERE year BETWEEN 2012 AND 2024 ORDER BY year, month, crop_id LIMIT 500"""

LOOKUP_REVENUE = _with(*_ALL, _REVENUE) + """
SELECT municipality, year, crop, CAST(yield_kg_ha AS DOUBLE) AS yield_kg_ha, price_micro / 1000000.0 AS harvest_price_per_bag,
       revenue_cents / 100.0 AS revenue_per_ha
FROM revenue WHERE year = 2022 ORDER BY municipality, municipality_id, crop_id LIMIT 500"""

BY_QUERY.update({
    "crop_area_share": CROP_AREA_SHARE,
    "price_volatility": PRICE_VOLATILITY,
    "drought_yield_loss": DROUGHT_YIELD_LOSS,
    "yield_anomaly": YIELD_ANOMALY,
    "price_year_over_year": PRICE_YEAR_OVER_YEAR,
    "revenue_trend": REVENUE_TREND,
    "revenue_rank_by_year": REVENUE_RANK_BY_YEAR,
    "rolling_rain_30d": ROLLING_RAIN_30D,
    "lookup_production": LOOKUP_PRODUCTION,
    "lookup_season_rain": LOOKUP_SEASON_RAIN,
    "lookup_prices": LOOKUP_PRICES,
    "lookup_revenue": LOOKUP_REVENUE,
})


DRY_SPELLS = _with(WEATHER_ATTEMPTS) + """
, days AS (
    SELECT municipality_id, CAST(CASE WHEN month(date) >= 10 THEN year(date) + 1 ELSE year(date) END AS INTEGER) AS season,
           date, count(*) AS n, count(rain_mm) AS known, sum(rain_mm) AS rain
    FROM w_rows WHERE is_current AND (month(date) >= 10 OR month(date) <= 3) GROUP BY ALL
), runs AS (
    SELECT municipality_id, season, date,
           date - CAST(row_number() OVER (PARTITION BY municipality_id, season ORDER BY date) AS INTEGER) AS grp
    FROM days WHERE n = known AND rain < 1.0
), spells AS (
    SELECT municipality_id, season, count(*) AS len, min(date) AS start FROM runs GROUP BY municipality_id, season, grp
), best AS (
    SELECT municipality_id, season, len, start,
           row_number() OVER (PARTITION BY municipality_id, season ORDER BY len DESC, start) AS r
    FROM spells
)
SELECT d.municipality_id, d.season, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_dry_days, b.start AS spell_start
FROM (SELECT DISTINCT municipality_id, season FROM days) d
LEFT JOIN best b ON b.municipality_id = d.municipality_id AND b.season = d.season AND b.r = 1"""

SEASON_RAIN_ANOMALY = _with(*_ALL) + """
, s AS (
    SELECT municipality_id, CAST(CASE WHEN month(date) >= 10 THEN year(date) + 1 ELSE year(date) END AS INTEGER) AS season,
           count(DISTINCT date) AS present
    FROM w_rows WHERE is_current AND (month(date) >= 10 OR month(date) <= 3) GROUP BY ALL
), complete AS (
    SELECT f.municipality_id, f.season, CAST(f.season_rain_mm AS DOUBLE) AS rain
    FROM fact_season_weather f JOIN s USING (municipality_id, season)
    WHERE s.present = make_date(f.season, 3, 31) - make_date(f.season - 1, 10, 1) + 1 AND f.season_rain_mm IS NOT NULL
), m AS (SELECT municipality_id, avg(rain) AS mean_rain_mm FROM complete GROUP BY ALL)
SELECT c.municipality_id, c.season, c.rain AS season_rain_mm, m.mean_rain_mm, c.rain - m.mean_rain_mm AS anomaly_mm,
       CASE WHEN m.mean_rain_mm <> 0 THEN c.rain / m.mean_rain_mm END AS ratio
FROM complete c JOIN m USING (municipality_id)"""

RAIN_YIELD_CORRELATION = _with(*_ALL, _VIEWS) + """
, pairs AS (
    SELECT s.municipality_id, CAST(s.season_rain_mm AS DOUBLE) AS x, CAST(f.yield_kg_ha AS DOUBLE) AS y
    FROM season_weather_view s JOIN fact_production f ON f.municipality_id = s.municipality_id
         AND f.year = s.season AND f.crop_id = 40124
    WHERE s.season_rain_mm IS NOT NULL AND f.yield_kg_ha IS NOT NULL
)
SELECT municipality_id, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS r
FROM pairs GROUP BY ALL"""

RAIN_YIELD_REGRESSION = _with(*_ALL) + """
, pairs AS (
    SELECT f.crop_id, CAST(w.season_rain_mm AS DOUBLE) AS x, CAST(f.yield_kg_ha AS DOUBLE) AS y
    FROM fact_production f JOIN fact_season_weather w ON w.municipality_id = f.municipality_id AND w.season = f.year
    WHERE f.yield_kg_ha IS NOT NULL AND w.season_rain_mm IS NOT NULL
), s AS (
    SELECT crop_id, count(*) AS n, var_samp(x) AS vx, var_samp(y) AS vy, covar_samp(x, y) AS cxy, avg(x) AS mx, avg(y) AS my
    FROM pairs GROUP BY ALL
)
SELECT crop_id, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM s"""

HEAVY_HITTER_CLIENTS = r"""
WITH rows AS (
    SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day,
           coalesce(nullif(regexp_replace(split_part(forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), ''),
                    nullif(regexp_replace(peer, '^\s+|\s+$', '', 'g'), ''), 'unknown') AS client
    FROM edge_requests
), per AS (SELECT day, client, count(*) AS requests FROM rows GROUP BY ALL),
tot AS (SELECT day, sum(requests) AS total FROM per GROUP BY ALL)
SELECT day, client, requests FROM per JOIN tot USING (day) WHERE requests >= 0.01 * total"""

BY_QUERY.update({
    "dry_spells": DRY_SPELLS,
    "season_rain_anomaly": SEASON_RAIN_ANOMALY,
    "rain_yield_correlation": RAIN_YIELD_CORRELATION,
    "rain_yield_regression": RAIN_YIELD_REGRESSION,
    "heavy_hitter_clients_approx": HEAVY_HITTER_CLIENTS,
})


# Sliding quota by recursion: each step takes a key's next event in (ts, event_id) order
# and carries the timestamps of its admitted events that are still inside the window.
_QUOTA_EVENTS = r"""
ev AS (
    SELECT DISTINCT ON (event_id) event_id, service, path, authorized,
           coalesce(nullif(regexp_replace(split_part(forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), ''),
                    nullif(regexp_replace(peer, '^\s+|\s+$', '', 'g'), ''), 'unknown') AS client,
           epoch_us(ts) AS t, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day
    FROM edge_requests
)"""


def _walk(name: str, source: str, key: str, limit: int) -> str:
    return f"""
{name}_n AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY t, event_id) AS rn FROM {source}),
{name}(k, rn, event_id, t, admitted, kept) AS (
    SELECT {key}, rn, event_id, t, true, [t] FROM {name}_n WHERE rn = 1
    UNION ALL
    SELECT n.{key}, n.rn, n.event_id, n.t,
           len(list_filter(w.kept, lambda x: x > n.t - 60000000)) < {limit},
           CASE WHEN len(list_filter(w.kept, lambda x: x > n.t - 60000000)) < {limit}
                THEN list_append(list_filter(w.kept, lambda x: x > n.t - 60000000), n.t)
                ELSE list_filter(w.kept, lambda x: x > n.t - 60000000) END
    FROM {name} w JOIN {name}_n n ON n.{key} = w.k AND n.rn = w.rn + 1
)"""


SLIDING_QUOTA = "WITH RECURSIVE " + ",".join([_QUOTA_EVENTS.strip(), _walk("by_client", "ev", "client", 30).strip()]) + """
SELECT w.event_id, e.client, w.admitted FROM by_client w JOIN ev e USING (event_id)"""

_TIERED = ",".join([
    _QUOTA_EVENTS.strip(),
    "counted AS (SELECT * FROM ev WHERE path IS DISTINCT FROM '/healthz')",
    _walk("by_client", "counted", "client", 30).strip(),
    """passed AS (SELECT e.*, '*' AS shared_key FROM counted e JOIN by_client w USING (event_id)
                  WHERE w.admitted AND e.authorized IS TRUE)""",
    _walk("shared", "passed", "shared_key", 120).strip(),
    """decisions AS (
    SELECT e.event_id, e.client, e.service, e.day,
           CASE WHEN e.path = '/healthz' THEN 'exempt'
                WHEN NOT c.admitted THEN 'client_limited'
                WHEN e.authorized IS NOT TRUE THEN 'unauthorized'
                WHEN s.admitted THEN 'admitted' ELSE 'shared_limited' END AS decision
    FROM ev e LEFT JOIN by_client c USING (event_id) LEFT JOIN shared s USING (event_id)
)"""])

TIERED_QUOTA = "WITH RECURSIVE " + _TIERED + """
SELECT event_id, client, service, decision FROM decisions"""

REJECTED_CLIENTS_DAILY = "WITH RECURSIVE " + _TIERED + """
SELECT day, client, count(*) AS requests,
       count(*) FILTER (WHERE decision = 'client_limited') AS client_limited,
       count(*) FILTER (WHERE decision = 'unauthorized') AS unauthorized,
       count(*) FILTER (WHERE decision = 'shared_limited') AS shared_limited
FROM decisions GROUP BY ALL
HAVING count(*) FILTER (WHERE decision IN ('client_limited', 'unauthorized', 'shared_limited')) > 0"""

BY_QUERY.update({
    "sliding_quota": SLIDING_QUOTA,
    "tiered_quota": TIERED_QUOTA,
    "rejected_clients_daily": REJECTED_CLIENTS_DAILY,
})


_ON_TIME = r"""
stamped AS (
    SELECT *, epoch_us(logged_at) - epoch_us(ts) > 600000000 AS late FROM (
        SELECT DISTINCT ON (event_id) event_id, ts, logged_at, service,
               coalesce(nullif(regexp_replace(split_part(forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), ''),
                        nullif(regexp_replace(peer, '^\s+|\s+$', '', 'g'), ''), 'unknown') AS client,
               epoch_us(ts) AS t
        FROM edge_requests)
),
on_time AS (SELECT * FROM stamped WHERE NOT late)"""

SLIDING_QUOTA_STREAM = "WITH RECURSIVE " + ",".join([_ON_TIME.strip(), _walk("by_client", "on_time", "client", 30).strip()]) + """
SELECT w.event_id, e.client, CASE WHEN w.admitted THEN 'admitted' ELSE 'rejected' END AS decision
FROM by_client w JOIN on_time e USING (event_id)
UNION ALL
SELECT event_id, client, 'late' FROM stamped WHERE late"""

REQUESTS_PER_MINUTE = _with(_ON_TIME) + """
SELECT make_timestamp((t // 60000000) * 60000000) AS window_start, service, count(*) AS requests
FROM on_time GROUP BY ALL"""

DEDUPE_REQUEST_LOG = """
SELECT DISTINCT ON (event_id) event_id, ts, logged_at, method, path, forwarded_for, peer, authorized, service, tool,
       arguments
FROM edge_requests"""

BY_QUERY.update({
})


_VECTORS = r"""
idx AS (
    SELECT vec_id, list_transform(embedding, lambda x: round(CAST(x AS DOUBLE), 6)) AS v FROM embeddings
),
scorable AS (
    SELECT vec_id, v, len(v) AS w, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS nv FROM idx
    WHERE v IS NOT NULL AND len(v) > 0 AND NOT list_bool_or(list_transform(v, lambda x: x IS NULL))
)"""

_DIST = """CASE WHEN e.v IS NOT NULL AND len(e.v) > 0 AND len(e.v) = q.w AND e.nv > 0 AND q.nv > 0
                THEN 1.0 - list_sum(list_transform(list_zip(q.v, e.v), lambda p: p[1] * p[2])) / (q.nv * e.nv) END"""

SEARCH_CATALOG = _with(_VECTORS) + f"""
, q AS (SELECT v, w, nv FROM scorable JOIN embeddings USING (vec_id)
        WHERE vec_id = (SELECT min(vec_id) FROM embeddings WHERE embedding IS NOT NULL)),
e AS (SELECT i.vec_id, i.v, len(i.v) AS w, sqrt(list_sum(list_transform(i.v, lambda x: x * x))) AS nv FROM idx i)
SELECT vec_id, round(1.0 - distance, 3) AS score FROM (
    SELECT e.vec_id, {_DIST} AS distance FROM e, q)
ORDER BY distance ASC NULLS LAST, vec_id LIMIT 5"""

SEARCH_CATALOG_BATCH = _with(_VECTORS) + f"""
, q AS (SELECT i.vec_id AS question_id, i.v, len(i.v) AS w, sqrt(list_sum(list_transform(i.v, lambda x: x * x))) AS nv
        FROM idx i WHERE i.v IS NOT NULL),
e AS (SELECT i.vec_id, i.v, len(i.v) AS w, sqrt(list_sum(list_transform(i.v, lambda x: x * x))) AS nv FROM idx i),
d AS (SELECT q.question_id, e.vec_id, {_DIST} AS distance FROM q, e)
SELECT question_id, CAST(rank AS INTEGER) AS rank, vec_id, round(1.0 - distance, 3) AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance ASC NULLS LAST, vec_id) AS rank FROM d)
WHERE rank <= 5"""

BY_QUERY.update({
})
