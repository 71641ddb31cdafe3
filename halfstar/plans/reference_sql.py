"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result over the tables registered as views
under their own names (``ratings``, ``movie_lines``, ``rating_lines``). The
statements are written for clarity, not speed: windows over the whole table, a
plain rank for the split. The tests run them in DuckDB on small data and compare
with the Spark jobs, which reach the same rows by scalable plans.
"""

from __future__ import annotations

from fractions import Fraction

HALF_STARS = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

# Valid ratings: half-star values only, one row per pair, the latest time
# (null oldest) then the higher rating winning.
VALID_CTE = f"""v AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT user_id, item_id, rating, rated_at,
           row_number() OVER (PARTITION BY user_id, item_id
                              ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM ratings WHERE rating IN {HALF_STARS}) WHERE rn = 1)"""

# The item catalog: one row per decimal id, the line with the largest line_id winning.
CATALOG_CTE = r"""c AS (
  SELECT item_id, title, genres FROM (
    SELECT TRY_CAST(id_text AS BIGINT) AS item_id,
           CASE WHEN rest IS NULL THEN '' WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END AS title,
           CASE WHEN rest IS NULL OR p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS genres,
           row_number() OVER (PARTITION BY TRY_CAST(id_text AS BIGINT) ORDER BY line_id DESC) AS rn
    FROM (SELECT line_id, id_text, rest, strpos(rest, '::') AS p2 FROM (
            SELECT line_id,
                   CASE WHEN p1 = 0 THEN l ELSE substr(l, 1, p1 - 1) END AS id_text,
                   CASE WHEN p1 = 0 THEN NULL ELSE substr(l, p1 + 2) END AS rest
            FROM (SELECT line_id, l, strpos(l, '::') AS p1 FROM (
                    SELECT line_id,
                           CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                                ELSE line END AS l
                    FROM movie_lines))))
    WHERE regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL)
  WHERE rn = 1)"""


def split_ctes(source: str, p: str, seed: int, name: str = "marked") -> str:
    """CTEs binning ``source`` at its quartile breaks and marking the first
    ``ceil(p * n)`` rows of each bin by seeded md5 as ``held_out``."""
    frac = Fraction(p)
    num, den = frac.numerator, frac.denominator
    return f"""{name}_q AS (
  SELECT min(rating) AS lo, max(rating) AS hi,
         quantile_cont(rating, [0.25, 0.5, 0.75]) AS qs FROM {source}),
{name}_breaks AS (
  SELECT DISTINCT unnest([lo, qs[1], qs[2], qs[3], hi]) AS b FROM {name}_q),
{name}_binned AS (
  SELECT s.*, greatest(1, (SELECT count(*) FROM {name}_breaks WHERE b < s.rating)) AS bin
  FROM {source} s),
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bin ORDER BY
              md5('{seed}:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)),
              user_id, item_id) AS rn,
         count(*) OVER (PARTITION BY bin) AS n_bin
  FROM {name}_binned),
{name} AS (
  SELECT * EXCLUDE (bin, rn, n_bin), rn <= (n_bin * {num} + {den - 1}) // {den} AS held_out
  FROM {name}_ranked)"""


OUTER_CTES = f"""{VALID_CTE},
{split_ctes('v', '0.1', 1, 'outer_marked')},
outer_rest AS (SELECT user_id, item_id, rating, rated_at FROM outer_marked WHERE NOT held_out),
outer_split AS (
  SELECT user_id, item_id, rating, rated_at, 'development' AS split FROM outer_rest
  UNION ALL
  SELECT user_id, item_id, rating, rated_at,
         CASE WHEN item_id IN (SELECT item_id FROM outer_rest)
                   AND user_id IN (SELECT user_id FROM outer_rest)
              THEN 'holdout' ELSE 'development' END AS split
  FROM outer_marked WHERE held_out),
dev AS (SELECT user_id, item_id, rating, rated_at FROM outer_split WHERE split = 'development'),
hold AS (SELECT user_id, item_id, rating, rated_at FROM outer_split WHERE split = 'holdout')"""

# The inner split is drawn from the development rows, so the holdout never influences tuning.
INNER_CTES = f"""{OUTER_CTES},
{split_ctes('dev', '0.35', 123, 'inner_marked')},
train AS (SELECT user_id, item_id, rating, rated_at FROM inner_marked WHERE NOT held_out),
test AS (SELECT user_id, item_id, rating, rated_at FROM inner_marked
         WHERE held_out
           AND item_id IN (SELECT item_id FROM train)
           AND user_id IN (SELECT user_id FROM train)),
mu AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM train)"""


def _shrunk_biases(rows: str, lam_item: float, lam_user: float, prefix: str) -> str:
    return f"""{prefix}_bi AS (
  SELECT item_id, (sum(rating) - count(*) * (SELECT mu FROM {prefix}_mu)) / (count(*) + {lam_item}) AS b_i
  FROM {rows} GROUP BY item_id),
{prefix}_bu AS (
  SELECT r.user_id,
         (sum(r.rating - b.b_i) - count(*) * (SELECT mu FROM {prefix}_mu)) / (count(*) + {lam_user}) AS b_u
  FROM {rows} r JOIN {prefix}_bi b USING (item_id) GROUP BY r.user_id)"""


BIAS_LEADERBOARD_SQL = f"""WITH {INNER_CTES},
m_mu AS (SELECT mu FROM mu),
{_shrunk_biases('train', 2.0, 2.0, 'm')},
scored AS (
  SELECT t.rating, (SELECT mu FROM mu) AS p1,
         (SELECT mu FROM mu) + bi.b_i AS p2,
         (SELECT mu FROM mu) + bi.b_i + bu.b_u AS p3
  FROM test t LEFT JOIN m_bi bi USING (item_id) LEFT JOIN m_bu bu USING (user_id))
SELECT 1 AS step, 'Baseline model' AS method, sqrt(avg(power(p1 - rating, 2))) AS rmse FROM scored
UNION ALL
SELECT 2, 'Movie effect, regularized', sqrt(avg(power(p2 - rating, 2))) FROM scored
UNION ALL
SELECT 3, 'Movie + user, regularized', sqrt(avg(power(p3 - rating, 2))) FROM scored"""


# ---------------------------------------------------------------- reading and cleaning

# Good lines of the raw ratings export.
_RATING_LINE_FIELDS = r"""fields AS (
  SELECT line_id, file, line_no, line, len(parts) AS nf,
         trim(parts[1], ' ' || chr(9)) AS u, trim(parts[2], ' ' || chr(9)) AS i,
         trim(parts[3], ' ' || chr(9)) AS r, trim(parts[4], ' ' || chr(9)) AS s
  FROM (SELECT line_id, file, line_no, line,
               string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                                 ELSE line END, '::') AS parts
        FROM rating_lines)),
good_lines AS (
  SELECT line_id, CAST(u AS BIGINT) AS user_id, CAST(i AS BIGINT) AS item_id, CAST(r AS DOUBLE) AS rating,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(s AS BIGINT)) AS rated_at
  FROM fields
  WHERE nf = 4
    AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
    AND regexp_full_match(i, '[0-9]+') AND TRY_CAST(i AS BIGINT) IS NOT NULL
    AND regexp_full_match(r, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(r AS DOUBLE) IN """ + HALF_STARS + r"""
    AND regexp_full_match(s, '[0-9]+') AND length(s) <= 12 AND TRY_CAST(s AS BIGINT) <= 253402300799)"""

READ_RATINGS_SQL = f"""WITH {_RATING_LINE_FIELDS}
SELECT line_id, user_id, item_id, rating, rated_at FROM good_lines"""

READ_ITEMS_SQL = f"""WITH {CATALOG_CTE}
SELECT item_id, title, genres FROM c"""

QUARANTINE_RATINGS_SQL = f"""WITH {CATALOG_CTE},
r AS (
  SELECT user_id, item_id, rating, rated_at,
         CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN NOT coalesce(rating IN {HALF_STARS}, false) THEN 'bad_rating'
              WHEN rated_at IS NULL THEN 'null_time'
              WHEN item_id NOT IN (SELECT item_id FROM c) THEN 'unknown_item' END AS reason0
  FROM ratings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM r WHERE reason0 IS NULL)
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN rn = 1 THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN rn = 1 THEN NULL ELSE 'repeat' END AS reason
FROM ranked
UNION ALL
SELECT user_id, item_id, rating, rated_at, 'rejected', reason0 FROM r WHERE reason0 IS NOT NULL"""

ENRICHED_CTES = f"""{VALID_CTE},
{CATALOG_CTE},
e AS (SELECT v.user_id, v.item_id, v.rating, v.rated_at, c.title, c.genres
      FROM v LEFT JOIN c ON v.item_id = c.item_id)"""

ENRICH_RATINGS_SQL = f"""WITH {ENRICHED_CTES}
SELECT user_id, item_id, rating, rated_at, title, genres FROM e"""

VALIDATE_UNIQUE_PAIRS_SQL = """SELECT user_id, item_id, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM (SELECT user_id, item_id, rating, rated_at, count(*) AS c FROM ratings
      GROUP BY user_id, item_id, rating, rated_at)
GROUP BY user_id, item_id
HAVING sum(c) >= 2"""

PREPARE_DATASET_SQL = f"""WITH {_RATING_LINE_FIELDS},
{CATALOG_CTE},
pairs AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM good_lines) WHERE rn = 1),
pe AS (SELECT p.user_id, p.item_id, p.rating, p.rated_at, c.title, c.genres
       FROM pairs p LEFT JOIN c ON p.item_id = c.item_id),
{split_ctes('pe', '0.1', 1, 'prep_marked')},
prep_rest AS (SELECT * FROM prep_marked WHERE NOT held_out)
SELECT user_id, item_id, rating, rated_at, title, genres, 'development' AS split FROM prep_rest
UNION ALL
SELECT user_id, item_id, rating, rated_at, title, genres,
       CASE WHEN item_id IN (SELECT item_id FROM prep_rest) AND user_id IN (SELECT user_id FROM prep_rest)
            THEN 'holdout' ELSE 'development' END
FROM prep_marked WHERE held_out"""

LOAD_OR_PREPARE_SQL = f"""SELECT user_id, item_id, rating, rated_at, title, genres
FROM ({PREPARE_DATASET_SQL}) WHERE split = 'development'"""

WRITE_SNAPSHOT_SQL = f"""WITH {ENRICHED_CTES},
{split_ctes('e', '0.1', 1, 'snap_marked')},
snap_rest AS (SELECT * FROM snap_marked WHERE NOT held_out)
SELECT user_id, item_id, rating, rated_at, title, genres, 'development' AS split FROM snap_rest
UNION ALL
SELECT user_id, item_id, rating, rated_at, title, genres,
       CASE WHEN item_id IN (SELECT item_id FROM snap_rest) AND user_id IN (SELECT user_id FROM snap_rest)
            THEN 'holdout' ELSE 'development' END
FROM snap_marked WHERE held_out"""

# ---------------------------------------------------------------- splits and samples

STRATIFIED_SPLIT_SQL = f"""WITH {VALID_CTE},
{split_ctes('v', '0.35', 123, 'inner_marked')}
SELECT user_id, item_id, rating, held_out FROM inner_marked"""

HOLDOUT_DROP_COLD_SQL = f"""WITH {INNER_CTES}
SELECT user_id, item_id, rating, 'train' AS split FROM train
UNION ALL
SELECT user_id, item_id, rating, 'test' AS split FROM test"""

HOLDOUT_RETURN_COLD_SQL = f"""WITH {OUTER_CTES}
SELECT user_id, item_id, rating, split FROM outer_split"""


def _hash_sample(n: int, seed: int) -> str:
    return f"""SELECT * FROM e
ORDER BY md5('{seed}:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)), user_id, item_id
LIMIT {n}"""


PREVIEW_SAMPLE_SQL = f"""WITH {ENRICHED_CTES}
SELECT user_id, item_id, rating, rated_at, title, genres FROM ({_hash_sample(7, 1)})"""

_FLAGS = ",\n       ".join(
    f"CAST(coalesce(contains(genres, '{g}'), false) AS INTEGER) AS genre_{g.lower()}"
    for g in ["Action", "Adventure", "Comedy", "Drama", "Thriller"])

GENRE_SAMPLE_CTES = f"""{ENRICHED_CTES},
gs AS (SELECT user_id, item_id, rating, genres,
       {_FLAGS}
       FROM ({_hash_sample(50000, 1)}))"""

GENRE_SAMPLE_SQL = f"""WITH {GENRE_SAMPLE_CTES}
SELECT * FROM gs"""

DISTINCT_TITLES_SQL = f"""WITH {ENRICHED_CTES}
SELECT DISTINCT item_id, title FROM e"""

# ---------------------------------------------------------------- profiles of the development set

TABLE_SHAPE_SQL = f"""WITH {OUTER_CTES}
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(6 AS BIGINT) AS n_columns FROM dev"""

DISTINCT_COUNTS_SQL = f"""WITH {OUTER_CTES}
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n_users, CAST(count(DISTINCT item_id) AS BIGINT) AS n_items FROM dev"""

ITEM_ACTIVITY_SQL = f"""WITH {OUTER_CTES}
SELECT item_id, CAST(count(*) AS BIGINT) AS n FROM dev GROUP BY item_id"""

USER_ACTIVITY_SQL = f"""WITH {OUTER_CTES}
SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM dev GROUP BY user_id"""

PEAK_ACTIVITY_SQL = f"""WITH {OUTER_CTES}
SELECT (SELECT CAST(max(n) AS BIGINT) FROM (SELECT count(*) AS n FROM dev GROUP BY item_id)) AS max_item_n,
       (SELECT CAST(max(n) AS BIGINT) FROM (SELECT count(*) AS n FROM dev GROUP BY user_id)) AS max_user_n"""


def _top(key: str, n: int) -> str:
    return f"""WITH {OUTER_CTES}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, {key}) AS BIGINT) AS rank, {key}, n
  FROM (SELECT {key}, CAST(count(*) AS BIGINT) AS n FROM dev GROUP BY {key}))
WHERE rank <= {n}"""


TOP_RATED_ITEMS_SQL = _top("item_id", 2000)
TOP_ACTIVE_USERS_SQL = _top("user_id", 800)

RATING_HISTOGRAM_SQL = f"""WITH {OUTER_CTES}
SELECT rating, CAST(count(*) AS BIGINT) AS n FROM dev GROUP BY rating"""

TITLE_HISTOGRAMS_SQL = f"""WITH {OUTER_CTES},
{CATALOG_CTE}
SELECT p.pattern, d.rating, CAST(count(*) AS BIGINT) AS n
FROM dev d JOIN c ON d.item_id = c.item_id
JOIN (SELECT unnest(['Harbor Girl', '^Silent', 'Nova 3']) AS pattern) p
  ON regexp_matches(c.title, p.pattern)
GROUP BY p.pattern, d.rating"""

# ---------------------------------------------------------------- genres

LABEL_FLAGS_SQL = f"""WITH {ENRICHED_CTES}
SELECT user_id, item_id, genres,
       {_FLAGS}
FROM e"""

LABEL_MEANS_SQL = f"""WITH {GENRE_SAMPLE_CTES}
SELECT """ + ",\n       ".join(
    f"sum(rating * genre_{g}) / nullif(sum(genre_{g}), 0) AS avg_{g}"
    for g in ["action", "adventure", "comedy", "drama", "thriller"]) + """,
       avg(rating) AS avg_all
FROM gs"""

LABEL_BOX_STATS_SQL = f"""WITH {GENRE_SAMPLE_CTES},
stacked AS (
  SELECT 'Action' AS genre, genre_action AS flag, rating FROM gs
  UNION ALL SELECT 'Comedy', genre_comedy, rating FROM gs
  UNION ALL SELECT 'Drama', genre_drama, rating FROM gs
  UNION ALL SELECT 'Thriller', genre_thriller, rating FROM gs),
box AS (
  SELECT genre, flag, CAST(count(*) AS BIGINT) AS n,
         quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
         quantile_cont(rating, 0.75) AS q3
  FROM stacked GROUP BY genre, flag)
SELECT b.genre, CAST(b.flag AS INTEGER) AS flag, b.n, b.q1, b.median, b.q3,
       min(s.rating) FILTER (WHERE s.rating >= b.q1 - 1.5 * (b.q3 - b.q1)) AS lower_whisker,
       max(s.rating) FILTER (WHERE s.rating <= b.q3 + 1.5 * (b.q3 - b.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE s.rating < b.q1 - 1.5 * (b.q3 - b.q1)
                              OR s.rating > b.q3 + 1.5 * (b.q3 - b.q1)) AS BIGINT) AS n_outliers
FROM box b JOIN stacked s ON s.genre = b.genre AND s.flag = b.flag
GROUP BY b.genre, b.flag, b.n, b.q1, b.median, b.q3"""

# ---------------------------------------------------------------- effect models on the inner split

GLOBAL_MEAN_SQL = f"""WITH {INNER_CTES}
SELECT mu, CAST(n_train AS BIGINT) AS n_train FROM mu"""

MEAN_MODEL_SQL = f"""WITH {INNER_CTES}
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_scored,
       CASE WHEN count(*) > 0 THEN sqrt(avg(power((SELECT mu FROM mu) - rating, 2))) END AS rmse
FROM test"""

ITEM_BIAS_SQL = f"""WITH {INNER_CTES},
{CATALOG_CTE}
SELECT t.item_id, c.title, (sum(t.rating) - count(*) * (SELECT mu FROM mu)) / count(*) AS item_bias
FROM train t LEFT JOIN c ON t.item_id = c.item_id
GROUP BY t.item_id, c.title"""

ITEM_BIAS_SHRUNK_SQL = f"""WITH {INNER_CTES}
SELECT item_id, (sum(rating) - count(*) * (SELECT mu FROM mu)) / (count(*) + 2.0) AS item_bias
FROM train GROUP BY item_id"""

USER_BIAS_SQL = f"""WITH {INNER_CTES},
bi AS (SELECT item_id, (sum(rating) - count(*) * (SELECT mu FROM mu)) / (count(*) + 2.0) AS b_i
       FROM train GROUP BY item_id)
SELECT t.user_id, (sum(t.rating - bi.b_i) - count(*) * (SELECT mu FROM mu)) / count(*) AS user_bias
FROM train t JOIN bi USING (item_id) GROUP BY t.user_id"""

_SHARED_2 = f"""{INNER_CTES},
m_mu AS (SELECT mu FROM mu),
{_shrunk_biases('train', 2.0, 2.0, 'm')}"""

ITEM_USER_BIAS_SHRUNK_SQL = f"""WITH {_SHARED_2}
SELECT 'item' AS kind, item_id AS id, b_i AS bias FROM m_bi
UNION ALL
SELECT 'user', user_id, b_u FROM m_bu"""

PREDICT_BIASES_SQL = f"""WITH {_SHARED_2}
SELECT t.user_id, t.item_id, t.rating, (SELECT mu FROM mu) + bi.b_i + bu.b_u AS prediction,
       (SELECT mu FROM mu) + bi.b_i + bu.b_u - t.rating AS error
FROM test t LEFT JOIN m_bi bi ON t.item_id = bi.item_id LEFT JOIN m_bu bu ON t.user_id = bu.user_id"""


def _tune(lambdas: list[float], shared: bool) -> str:
    grid = ", ".join(repr(x) for x in lambdas)
    user_part = ""
    pred = "(SELECT mu FROM mu) + bi.b_i"
    join = ""
    if shared:
        user_part = """,
bu AS (
  SELECT t.user_id, g.lam, sum(t.rating - (SELECT mu FROM mu) - bi.b_i) / (count(*) + g.lam) AS b_u
  FROM train t JOIN bi ON t.item_id = bi.item_id JOIN grid g ON bi.lam = g.lam
  GROUP BY t.user_id, g.lam)"""
        pred = "(SELECT mu FROM mu) + bi.b_i + bu.b_u"
        join = "LEFT JOIN bu ON bu.user_id = t.user_id AND bu.lam = g.lam"
    return f"""WITH {INNER_CTES},
grid AS (SELECT unnest([{grid}]) AS lam),
stats AS (SELECT item_id, count(*) AS n, sum(rating) AS s FROM train GROUP BY item_id),
bi AS (SELECT st.item_id, g.lam, (st.s - st.n * (SELECT mu FROM mu)) / (st.n + g.lam) AS b_i
       FROM stats st CROSS JOIN grid g){user_part},
scores AS (
  SELECT g.lam AS "lambda", sqrt(avg(power({pred} - t.rating, 2))) AS rmse
  FROM test t CROSS JOIN grid g
  LEFT JOIN bi ON bi.item_id = t.item_id AND bi.lam = g.lam
  {join}
  GROUP BY g.lam)
SELECT "lambda", rmse, row_number() OVER (ORDER BY rmse, "lambda") = 1 AS best FROM scores"""


TUNE_ITEM_LAMBDA_SQL = _tune([1.5, 1.75, 2.0, 2.25, 2.5, 2.75, 3.0], shared=False)
TUNE_SHARED_LAMBDA_SQL = _tune([4.6, 4.7, 4.8, 4.9, 5.0, 5.1, 5.2], shared=True)


def _dev_leaderboard(scored_rows: str, labels: tuple[str, str, str]) -> str:
    return f"""WITH {OUTER_CTES},
d_mu AS (SELECT avg(rating) AS mu FROM dev),
{_shrunk_biases('dev', 2.0, 2.0, 'd')},
scored AS (
  SELECT t.rating, (SELECT mu FROM d_mu) AS p1,
         (SELECT mu FROM d_mu) + bi.b_i AS p2,
         (SELECT mu FROM d_mu) + bi.b_i + bu.b_u AS p3
  FROM {scored_rows} t LEFT JOIN d_bi bi USING (item_id) LEFT JOIN d_bu bu USING (user_id))
SELECT 1 AS step, '{labels[0]}' AS method, sqrt(avg(power(p1 - rating, 2))) AS rmse FROM scored
UNION ALL
SELECT 2, '{labels[1]}', sqrt(avg(power(p2 - rating, 2))) FROM scored
UNION ALL
SELECT 3, '{labels[2]}', sqrt(avg(power(p3 - rating, 2))) FROM scored"""


REFIT_BIASES_IN_SAMPLE_SQL = _dev_leaderboard("dev", (
    "Baseline model (in sample)", "Movie effect, regularized", "Movie and user effect (regul., in sample)"))
EVALUATE_HOLDOUT_BIASES_SQL = _dev_leaderboard("hold", (
    "Baseline model (out of sample)", "Movie effect, regularized (out of sample)",
    "Movie and user effect (regul., out of sample)"))

# ---------------------------------------------------------------- the centred matrix


def _support(m: int) -> str:
    return f"""{INNER_CTES},
sup_items AS (SELECT item_id FROM train GROUP BY item_id HAVING count(*) >= {m}),
sup_kept AS (SELECT user_id, item_id, rating FROM train WHERE item_id IN (SELECT item_id FROM sup_items)),
sup_users AS (SELECT user_id FROM sup_kept GROUP BY user_id HAVING count(*) >= {m}),
sup AS (SELECT * FROM sup_kept WHERE user_id IN (SELECT user_id FROM sup_users)),
c1 AS (SELECT s.user_id, s.item_id, s.rating - avg(s.rating) OVER (PARTITION BY s.item_id) AS v1 FROM sup s),
centred AS (SELECT user_id, item_id, v1 - avg(v1) OVER (PARTITION BY user_id) AS value FROM c1)"""


MIN_SUPPORT_FILTER_SQL = f"""WITH {_support(15)}
SELECT user_id, item_id, rating FROM sup"""

DOUBLE_CENTER_SQL = f"""WITH {_support(15)}
SELECT user_id, item_id, value FROM centred"""

SPARSE_ROWS_SQL = f"""WITH {_support(15)},
idx AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS ix
        FROM (SELECT DISTINCT item_id FROM centred))
SELECT c.user_id, list(i.ix ORDER BY i.ix) AS indices, list(c.value ORDER BY i.ix) AS "values",
       CAST((SELECT count(*) FROM idx) AS INTEGER) AS n_items
FROM centred c JOIN idx i ON c.item_id = i.item_id
GROUP BY c.user_id"""

# ---------------------------------------------------------------- models on what they have not seen

ANTI_JOIN_ROWS_SQL = f"""WITH {OUTER_CTES},
{CATALOG_CTE},
t AS (SELECT m.user_id, m.item_id, m.rating, m.rated_at, c.title, c.genres
      FROM outer_marked m LEFT JOIN c USING (item_id) WHERE held_out)
SELECT * FROM t WHERE (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM hold)"""

# For every year the ratings of earlier years are reduced anew, so each year costs a pass of its own.
BACKTEST_BY_YEAR_SQL = f"""WITH r AS (
  SELECT *, year(rated_at) AS y FROM ratings
  WHERE rating IN {HALF_STARS} AND rated_at IS NOT NULL AND rated_at <> TIMESTAMP '1970-01-01 00:00:00'),
years AS (SELECT DISTINCT y AS yr FROM r),
test AS (
  SELECT y AS yr, user_id, item_id, rating FROM r
  QUALIFY row_number() OVER (PARTITION BY y, user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1),
train AS (
  SELECT yr, user_id, item_id, rating FROM years JOIN r ON r.y < years.yr
  QUALIFY row_number() OVER (PARTITION BY yr, user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1),
mu AS (SELECT yr, avg(rating) AS mu, count(*) AS n FROM train GROUP BY yr),
bi AS (SELECT yr, item_id, sum(rating - mu) / (count(*) + 2.0) AS b_i FROM train JOIN mu USING (yr) GROUP BY yr, item_id),
bu AS (SELECT yr, user_id, sum(rating - mu - b_i) / (count(*) + 2.0) AS b_u
       FROM train JOIN mu USING (yr) JOIN bi USING (yr, item_id) GROUP BY yr, user_id)
SELECT CAST(yr AS INTEGER) AS year, CAST(coalesce(any_value(n), 0) AS BIGINT) AS n_train, count(*) AS n_test,
       sqrt(avg(power(mu - rating, 2))) AS rmse_mean,
       sqrt(avg(power(mu + coalesce(b_i, 0) + coalesce(b_u, 0) - rating, 2))) AS rmse
FROM test LEFT JOIN mu USING (yr) LEFT JOIN bi USING (yr, item_id) LEFT JOIN bu USING (yr, user_id)
GROUP BY yr"""

EVALUATE_NEW_MOVIES_SQL = f"""WITH {OUTER_CTES},
{CATALOG_CTE},
movies AS (
  SELECT item_id, [contains(genres, 'Action'), contains(genres, 'Adventure'), contains(genres, 'Comedy'),
                   contains(genres, 'Drama'), contains(genres, 'Thriller')] AS flags,
         row_number() OVER (ORDER BY md5('1:' || item_id), item_id) <= ceil(count(*) OVER () / 10.0) AS is_new
  FROM c WHERE item_id IN (SELECT item_id FROM dev)),
train AS (SELECT * FROM dev WHERE item_id NOT IN (SELECT item_id FROM movies WHERE is_new)),
n_mu AS (SELECT avg(rating) AS mu FROM train),
{_shrunk_biases('train', 2.0, 2.0, 'n')},
g AS (SELECT flags, avg(b_i) AS g FROM movies JOIN n_bi USING (item_id) GROUP BY flags),
scored AS (
  SELECT d.rating, (SELECT mu FROM n_mu) AS mu, coalesce(b_u, 0) AS b_u, coalesce(g, 0) AS g
  FROM dev d JOIN movies m ON m.item_id = d.item_id AND is_new
  LEFT JOIN g USING (flags) LEFT JOIN n_bu u ON u.user_id = d.user_id)
SELECT 1 AS step, 'Baseline model' AS method, sqrt(avg(power(mu - rating, 2))) AS rmse FROM scored
UNION ALL SELECT 2, 'User effect', sqrt(avg(power(mu + b_u - rating, 2))) FROM scored
UNION ALL SELECT 3, 'Genre and user effect', sqrt(avg(power(mu + g + b_u - rating, 2))) FROM scored"""

EVALUATE_NEW_USERS_SQL = f"""WITH {VALID_CTE},
{_RATING_LINE_FIELDS},
n_mu AS (SELECT avg(rating) AS mu FROM v),
{_shrunk_biases('v', 2.0, 2.0, 'n')},
arriving AS (
  SELECT user_id, item_id, rating, rated_at FROM good_lines WHERE user_id NOT IN (SELECT user_id FROM v)
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1),
based AS (SELECT a.*, (SELECT mu FROM n_mu) + coalesce(b_i, 0) AS movie FROM arriving a LEFT JOIN n_bi USING (item_id)),
known AS (
  SELECT *, count(*) OVER w AS n_known, coalesce(sum(rating - movie) OVER w, 0) AS own FROM based
  WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT n_known, count(*) AS n, sqrt(avg(power(movie - rating, 2))) AS rmse_movie,
       sqrt(avg(power(movie + own / (n_known + 2.0) - rating, 2))) AS rmse
FROM known GROUP BY n_known"""

EVALUATE_GENRE_MODELS_SQL = f"""WITH {_SHARED_2},
{CATALOG_CTE},
labels AS (
  SELECT DISTINCT item_id, genre FROM (
    SELECT item_id, regexp_replace(unnest(string_split(lower(genres), '|')), '^\\s+|\\s+$', '', 'g') AS genre FROM c)
  WHERE genre <> ''),
tr AS (SELECT genre, user_id, item_id, rating FROM train JOIN labels USING (item_id)),
g_mu AS (SELECT genre, avg(rating) AS g_mu, count(*) AS n_train FROM tr GROUP BY genre),
g_bi AS (SELECT genre, item_id, sum(rating - g_mu) / (count(*) + 2.0) AS g_bi FROM tr JOIN g_mu USING (genre) GROUP BY genre, item_id),
g_bu AS (SELECT genre, user_id, sum(rating - g_mu - g_bi) / (count(*) + 2.0) AS g_bu
         FROM tr JOIN g_mu USING (genre) JOIN g_bi USING (genre, item_id) GROUP BY genre, user_id)
SELECT genre, any_value(n_train) AS n_train, count(*) AS n_test,
       sqrt(avg(power((SELECT mu FROM mu) + b_i + b_u - rating, 2))) AS rmse_all,
       sqrt(avg(power(g_mu + coalesce(g_bi, 0) + coalesce(g_bu, 0) - rating, 2))) AS rmse_genre
FROM test JOIN labels USING (item_id) JOIN m_bi USING (item_id) JOIN m_bu USING (user_id) LEFT JOIN g_mu USING (genre)
LEFT JOIN g_bi USING (genre, item_id) LEFT JOIN g_bu USING (genre, user_id)
GROUP BY genre"""

# Every job that has reference SQL, by job name.
REFERENCE_SQL = {
    "read_ratings": READ_RATINGS_SQL,
    "read_items": READ_ITEMS_SQL,
    "quarantine_ratings": QUARANTINE_RATINGS_SQL,
    "enrich_ratings": ENRICH_RATINGS_SQL,
    "validate_unique_pairs": VALIDATE_UNIQUE_PAIRS_SQL,
    "prepare_dataset": PREPARE_DATASET_SQL,
    "write_snapshot": WRITE_SNAPSHOT_SQL,
    "load_or_prepare": LOAD_OR_PREPARE_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "holdout_drop_cold": HOLDOUT_DROP_COLD_SQL,
    "holdout_return_cold": HOLDOUT_RETURN_COLD_SQL,
    "preview_sample": PREVIEW_SAMPLE_SQL,
    "genre_sample": GENRE_SAMPLE_SQL,
    "distinct_titles": DISTINCT_TITLES_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "distinct_counts": DISTINCT_COUNTS_SQL,
    "item_activity": ITEM_ACTIVITY_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "peak_activity": PEAK_ACTIVITY_SQL,
    "top_rated_items": TOP_RATED_ITEMS_SQL,
    "top_active_users": TOP_ACTIVE_USERS_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "title_histograms": TITLE_HISTOGRAMS_SQL,
    "label_flags": LABEL_FLAGS_SQL,
    "label_means": LABEL_MEANS_SQL,
    "label_box_stats": LABEL_BOX_STATS_SQL,
    "global_mean": GLOBAL_MEAN_SQL,
    "mean_model": MEAN_MODEL_SQL,
    "item_bias": ITEM_BIAS_SQL,
    "item_bias_shrunk": ITEM_BIAS_SHRUNK_SQL,
    "user_bias": USER_BIAS_SQL,
    "item_user_bias_shrunk": ITEM_USER_BIAS_SHRUNK_SQL,
    "predict_biases": PREDICT_BIASES_SQL,
    "bias_leaderboard": BIAS_LEADERBOARD_SQL,
    "refit_biases_in_sample": REFIT_BIASES_IN_SAMPLE_SQL,
    "evaluate_holdout_biases": EVALUATE_HOLDOUT_BIASES_SQL,
    "min_support_filter": MIN_SUPPORT_FILTER_SQL,
    "double_center": DOUBLE_CENTER_SQL,
    "sparse_rows": SPARSE_ROWS_SQL,
    "anti_join_rows": ANTI_JOIN_ROWS_SQL,
    "backtest_by_year": BACKTEST_BY_YEAR_SQL,
    "evaluate_new_movies": EVALUATE_NEW_MOVIES_SQL,
    "evaluate_new_users": EVALUATE_NEW_USERS_SQL,
    "evaluate_genre_models": EVALUATE_GENRE_MODELS_SQL,
}
