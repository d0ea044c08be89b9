"""Reference SQL (DuckDB dialect) for the named jobs whose results can be stated exactly.

Each query reads the input tables as views named ``partd_claims``,
``specialty_aliases``, ``drug_catalog``, ``state_territories`` and
``specialty_factors``, and computes in plain SQL what the Spark job computes,
so the two can be compared row for row. The building blocks below are common
table expressions shared by several queries; ``REFERENCE_SQL`` maps each job
name to its complete query. Segment-based jobs are checked with the fixed
starting centres, which make the clustering deterministic.
"""

from __future__ import annotations

# Unicode White_Space as an RE2 class (same set as the Spark trim).
_WS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') "
        "THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '')"
    )


def _round_even(x: str, digits: int) -> str:
    scale = float(10**digits)
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


VALID_LINE = (
    "npi IS NOT NULL AND coalesce(nppes_provider_country = 'US', false)"
    " AND ge65_suppress_flag IS DISTINCT FROM '#'"
    " AND coalesce(total_claim_count > 0, false)"
    " AND coalesce(total_drug_cost > 0 AND NOT isnan(total_drug_cost), false)"
)

FIRST_FAILED_RULE = (
    "CASE WHEN npi IS NULL THEN 'null_npi'"
    " WHEN NOT coalesce(nppes_provider_country = 'US', false) THEN 'non_us'"
    " WHEN ge65_suppress_flag IS NOT DISTINCT FROM '#' THEN 'suppressed'"
    " WHEN NOT coalesce(total_claim_count > 0, false) THEN 'zero_claims'"
    " WHEN NOT coalesce(total_drug_cost > 0 AND NOT isnan(total_drug_cost), false)"
    " THEN 'non_positive_cost' END"
)

SPEC_KEY = f"lower({_strip('specialty_description')})"

CLEAN_LINES_CTE = f"""
clean AS (
  SELECT v.record_id, v.npi, v.nppes_provider_last_org_name AS last_name,
         coalesce(v.nppes_provider_first_name, 'UNKNOWN') AS first_name,
         v.nppes_provider_state AS state,
         coalesce(t.territory, 'Other') AS territory,
         coalesce(a.specialty, CASE WHEN v.spec_key <> '' THEN {_title('v.spec_key')} END,
                  d.imputed_specialty, 'General Practice') AS specialty,
         {_title(_strip('v.drug_name'))} AS drug_name,
         v.drug_type, v.year, v.total_claim_count, v.total_drug_cost, v.bene_count
  FROM (SELECT *, {SPEC_KEY} AS spec_key, {_title('drug_name')} AS drug_key
        FROM partd_claims WHERE {VALID_LINE}) v
  LEFT JOIN specialty_aliases a ON a.alias = v.spec_key
  LEFT JOIN drug_catalog d ON d.drug_name = v.drug_key
  LEFT JOIN state_territories t ON t.state = v.nppes_provider_state
)"""

ROLLUP_CTE = f"""
rollup AS (
  SELECT npi,
         arg_min(last_name, record_id) FILTER (WHERE last_name IS NOT NULL) AS last_name,
         arg_min(first_name, record_id) FILTER (WHERE first_name IS NOT NULL) AS first_name,
         arg_min(state, record_id) FILTER (WHERE state IS NOT NULL) AS state,
         arg_min(territory, record_id) FILTER (WHERE territory IS NOT NULL) AS territory,
         arg_min(specialty, record_id) FILTER (WHERE specialty IS NOT NULL) AS specialty,
         CAST(max(year) AS INTEGER) AS recency_year,
         CAST(sum(total_claim_count) AS BIGINT) AS frequency,
         sum(CAST(total_drug_cost AS DECIMAL(18,2))) AS volume_exact,
         CAST(sum(CAST(total_drug_cost AS DECIMAL(18,2))) AS DOUBLE) AS volume,
         CAST(count(DISTINCT drug_name) AS BIGINT) AS unique_drugs,
         CAST(coalesce(sum(bene_count), 0) AS BIGINT) AS patient_count,
         CAST(count(DISTINCT year) AS BIGINT) AS years_active,
         CAST(coalesce(sum(total_claim_count) FILTER (WHERE drug_type = 'brand'), 0) AS BIGINT)
           AS brand_claims
  FROM clean GROUP BY npi
),
rollup_sov AS (
  SELECT *, {_round_even('least(greatest(CAST(brand_claims AS DOUBLE) / frequency, 0.0), 1.0)', 4)}
           AS brand_sov
  FROM rollup
)"""

RANKS_CTE = """
ranks AS (
  SELECT npi, frequency, volume,
         CAST(row_number() OVER (ORDER BY frequency, npi) AS BIGINT) AS frequency_rank,
         CAST(row_number() OVER (ORDER BY volume_exact, npi) AS BIGINT) AS volume_rank,
         CAST(count(*) OVER () AS BIGINT) AS n
  FROM rollup
),
quartiles AS (
  SELECT npi,
         CAST(CASE WHEN n <= 1 THEN 1
                   ELSE least(4, greatest(1, (4 * (frequency_rank - 1) + n - 2) // (n - 1))) END
              AS INTEGER) AS F_score,
         CAST(CASE WHEN n <= 1 THEN 1
                   ELSE least(4, greatest(1, (4 * (volume_rank - 1) + n - 2) // (n - 1))) END
              AS INTEGER) AS V_score
  FROM ranks
)"""

PRESCRIBERS_CTE = f"""
scored AS (
  SELECT r.*, CAST(CASE r.recency_year WHEN 2019 THEN 1 WHEN 2020 THEN 2 WHEN 2021 THEN 3
                                       WHEN 2022 THEN 4 ELSE 1 END AS INTEGER) AS R_score,
         q.F_score, q.V_score
  FROM rollup_sov r JOIN quartiles q USING (npi)
),
prescribers AS (
  SELECT npi, last_name, first_name, state, territory, specialty, recency_year, frequency,
         volume, unique_drugs, patient_count, years_active, brand_claims, brand_sov,
         R_score, F_score, V_score,
         {_round_even('R_score * 0.25::DOUBLE + F_score * 0.35::DOUBLE + V_score * 0.40::DOUBLE', 3)}
           AS RFM_score,
         CASE WHEN stddev_pop(R_score) OVER () = 0 THEN 0.0
              ELSE (R_score - avg(R_score) OVER ()) / stddev_pop(R_score) OVER () END AS R_norm,
         CASE WHEN stddev_pop(F_score) OVER () = 0 THEN 0.0
              ELSE (F_score - avg(F_score) OVER ()) / stddev_pop(F_score) OVER () END AS F_norm,
         CASE WHEN stddev_pop(V_score) OVER () = 0 THEN 0.0
              ELSE (V_score - avg(V_score) OVER ()) / stddev_pop(V_score) OVER () END AS V_norm,
         volume_exact
  FROM scored
)"""

ANNUAL_CTE = """
annual AS (
  SELECT npi, year, CAST(sum(total_claim_count) AS BIGINT) AS annual_claims
  FROM clean GROUP BY npi, year
)"""

# Slope from exact integer sums; the percentage and class as in the Spark job.
YOY_CTE = f"""
slope_sums AS (
  SELECT npi, count(*) AS n,
         sum(CAST(year - 2000 AS HUGEINT)) AS sx, sum(CAST(annual_claims AS HUGEINT)) AS sy,
         sum(CAST(year - 2000 AS HUGEINT) * annual_claims) AS sxy,
         sum(CAST(year - 2000 AS HUGEINT) * (year - 2000)) AS sxx
  FROM annual GROUP BY npi HAVING count(*) >= 2
),
trends AS (
  SELECT npi, CAST(n AS BIGINT) AS years,
         {_round_even('(CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE)) / (CAST(sy AS DOUBLE) / n + 1e-9) * 100.0', 2)}
           AS yoy_slope_pct
  FROM slope_sums
),
classified AS (
  SELECT npi, years, yoy_slope_pct,
         CASE WHEN yoy_slope_pct >= 10 THEN 'Growing' WHEN yoy_slope_pct <= -10 THEN 'Declining'
              ELSE 'Stable' END AS trend
  FROM trends
)"""

WITH_TREND_CTE = """
with_trend AS (
  SELECT p.*, c.yoy_slope_pct, coalesce(c.trend, 'Single Year') AS trend
  FROM prescribers p LEFT JOIN classified c USING (npi)
)"""

WINBACK_CTE = f"""
winback AS (
  SELECT w.npi, w.last_name, w.specialty, w.territory, w.recency_year, w.volume, w.R_score,
         w.V_score, w.trend, w.yoy_slope_pct, w.recovery_rate,
         {_round_even('w.volume * w.recovery_rate', 0)} AS recoverable_volume
  FROM (
    SELECT x.*, least({_round_even(
        "CASE WHEN 2022 - x.recency_year <= 2 THEN 0.28::DOUBLE"
        " WHEN 2022 - x.recency_year = 3 THEN 0.20::DOUBLE ELSE 0.14::DOUBLE END"
        " * coalesce(f.recovery_factor, 0.90::DOUBLE)", 4)}, 0.35::DOUBLE) AS recovery_rate
    FROM with_trend x LEFT JOIN specialty_factors f ON f.specialty = x.specialty
    WHERE x.V_score = 4 AND x.R_score = 1
  ) w
)"""


def _with(*ctes: str) -> str:
    return "WITH" + ",".join(ctes)


_SCORING = (CLEAN_LINES_CTE, ROLLUP_CTE, RANKS_CTE, PRESCRIBERS_CTE)

REFERENCE_SQL: dict[str, str] = {
    "ingest_raw_claims": "SELECT * FROM partd_claims",
    "raw_profile": """
SELECT CAST(count(*) AS BIGINT) AS raw_rows, 18 AS raw_columns,
       CAST(count(*) FILTER (WHERE npi IS NULL) AS BIGINT) AS null_npi,
       CAST(count(*) FILTER (WHERE specialty_description IS NULL) AS BIGINT) AS null_specialty,
       CAST(count(*) FILTER (WHERE total_drug_cost < 0) AS BIGINT) AS negative_cost,
       CAST(count(*) FILTER (WHERE total_claim_count = 0) AS BIGINT) AS zero_claims
FROM partd_claims""",
    "cleaning_funnel": f"""
WITH rules(step, rule) AS (VALUES (1, 'null_npi'), (2, 'non_us'), (3, 'suppressed'),
                                  (4, 'zero_claims'), (5, 'non_positive_cost')),
tagged AS (SELECT {FIRST_FAILED_RULE} AS rule FROM partd_claims),
dropped AS (SELECT r.step, r.rule, CAST(count(t.rule) AS BIGINT) AS dropped
            FROM rules r LEFT JOIN tagged t ON t.rule = r.rule GROUP BY r.step, r.rule)
SELECT CAST(step AS INTEGER) AS step, rule, dropped,
       CAST((SELECT count(*) FROM partd_claims)
            - sum(dropped) OVER (ORDER BY step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS remaining
FROM dropped""",
    "rejected_claims": f"""
SELECT * FROM (SELECT *, {FIRST_FAILED_RULE} AS reject_rule FROM partd_claims)
WHERE reject_rule IS NOT NULL""",
    "clean_claims": _with(CLEAN_LINES_CTE) + " SELECT * FROM clean",
    "clean_profile": _with(CLEAN_LINES_CTE)
    + """
SELECT CAST(count(*) AS BIGINT) AS clean_rows, CAST(count(DISTINCT npi) AS BIGINT) AS prescribers,
       CAST(count(DISTINCT specialty) AS BIGINT) AS specialties FROM clean""",
    "specialty_normalization_audit": f"""
SELECT v.raw_specialty,
       coalesce(a.specialty, CASE WHEN v.spec_key <> '' THEN {_title('v.spec_key')} END) AS normalized,
       v.lines, v.prescribers
FROM (SELECT specialty_description AS raw_specialty, {SPEC_KEY} AS spec_key,
             CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT npi) AS BIGINT) AS prescribers
      FROM partd_claims WHERE {VALID_LINE} GROUP BY specialty_description) v
LEFT JOIN specialty_aliases a ON a.alias = v.spec_key""",
    "state_territory_audit": f"""
SELECT v.state, coalesce(t.territory, 'Other') AS territory, v.lines, v.prescribers
FROM (SELECT nppes_provider_state AS state, CAST(count(*) AS BIGINT) AS lines,
             CAST(count(DISTINCT npi) AS BIGINT) AS prescribers
      FROM partd_claims WHERE {VALID_LINE} GROUP BY nppes_provider_state) v
LEFT JOIN state_territories t ON t.state = v.state""",
    "drug_name_audit": f"""
SELECT v.raw_drug_name, v.clean_name,
       EXISTS (SELECT 1 FROM drug_catalog d WHERE d.drug_name = v.clean_name) AS in_catalog,
       EXISTS (SELECT 1 FROM drug_catalog d WHERE d.drug_name = v.unstripped) AS imputes,
       v.lines, v.claims
FROM (SELECT drug_name AS raw_drug_name, {_title(_strip('drug_name'))} AS clean_name,
             {_title('drug_name')} AS unstripped, CAST(count(*) AS BIGINT) AS lines,
             CAST(sum(total_claim_count) AS BIGINT) AS claims
      FROM partd_claims WHERE {VALID_LINE} GROUP BY drug_name) v""",
    "check_clean_specialty": _with(CLEAN_LINES_CTE)
    + """
SELECT 'unknown_specialty' AS "check", CAST(count(*) FILTER (WHERE specialty = 'Unknown') AS BIGINT)
       AS observed, count(*) FILTER (WHERE specialty = 'Unknown') = 0 AS passed FROM clean""",
    "prescriber_rollup": _with(CLEAN_LINES_CTE, ROLLUP_CTE)
    + """
SELECT npi, last_name, first_name, state, territory, specialty, recency_year, frequency, volume,
       unique_drugs, patient_count, years_active, brand_claims, brand_sov FROM rollup_sov""",
    "prescriber_ordinal_ranks": _with(CLEAN_LINES_CTE, ROLLUP_CTE, RANKS_CTE)
    + " SELECT npi, frequency, volume, frequency_rank, volume_rank FROM ranks",
    "quartile_scores": _with(CLEAN_LINES_CTE, ROLLUP_CTE, RANKS_CTE) + " SELECT * FROM quartiles",
    "build_prescriber_rfm": _with(*_SCORING)
    + """
SELECT npi, last_name, first_name, state, territory, specialty, recency_year, frequency, volume,
       unique_drugs, patient_count, years_active, brand_claims, brand_sov, R_score, F_score,
       V_score, RFM_score, R_norm, F_norm, V_norm FROM prescribers""",
    "check_rfm_invariants": _with(*_SCORING)
    + """,
s AS (SELECT CAST(min(R_score) AS DOUBLE) AS r_min, CAST(max(R_score) AS DOUBLE) AS r_max,
             CAST(max(RFM_score) AS DOUBLE) AS rfm_max,
             CAST(count(*) - count(DISTINCT npi) AS DOUBLE) AS dups FROM prescribers)
SELECT 'r_score_min' AS "check", r_min AS observed, r_min >= 1 AS passed FROM s
UNION ALL SELECT 'r_score_max', r_max, r_max <= 4 FROM s
UNION ALL SELECT 'rfm_score_max', rfm_max, rfm_max = 4.0 FROM s
UNION ALL SELECT 'duplicate_npi', dups, dups = 0 FROM s""",
    "annual_claims": _with(CLEAN_LINES_CTE, ANNUAL_CTE) + " SELECT * FROM annual",
    "prescriber_yoy_trend": _with(CLEAN_LINES_CTE, ANNUAL_CTE, YOY_CTE)
    + " SELECT npi, years, yoy_slope_pct, trend FROM classified",
    "trend_distribution": _with(*_SCORING, ANNUAL_CTE, YOY_CTE, WITH_TREND_CTE)
    + " SELECT trend, CAST(count(*) AS BIGINT) AS prescribers FROM with_trend GROUP BY trend",
    "check_trend_invariants": _with(*_SCORING, ANNUAL_CTE, YOY_CTE, WITH_TREND_CTE)
    + """,
s AS (SELECT CAST(count(*) FILTER (WHERE trend = 'Single Year' AND yoy_slope_pct IS NOT NULL) AS BIGINT) a,
             CAST(count(*) FILTER (WHERE trend <> 'Single Year'
                                   AND (yoy_slope_pct IS NULL OR isnan(yoy_slope_pct))) AS BIGINT) b
      FROM with_trend)
SELECT 'single_year_with_slope' AS "check", a AS observed, a = 0 AS passed FROM s
UNION ALL SELECT 'multi_year_without_slope', b, b = 0 FROM s""",
    "build_winback": _with(*_SCORING, ANNUAL_CTE, YOY_CTE, WITH_TREND_CTE, WINBACK_CTE) + " SELECT * FROM winback",
    "winback_summary": _with(*_SCORING, ANNUAL_CTE, YOY_CTE, WITH_TREND_CTE, WINBACK_CTE)
    + """
SELECT CAST(count(*) AS BIGINT) AS candidates,
       coalesce(sum(recoverable_volume), 0.0) AS recoverable_total,
       avg(recovery_rate) AS avg_recovery_rate FROM winback""",
}


# Fixed-start k-means: Lloyd rounds on the weighted distinct points as a
# recursive query. After convergence further rounds change nothing, so the
# 300th round equals the point where the Spark job stops.
SEGMENTS_CTE = """
points AS (
  SELECT *, row_number() OVER (ORDER BY R_score, F_score, V_score) AS pid FROM (
    SELECT R_score, F_score, V_score, any_value(R_norm) AS x, any_value(F_norm) AS y,
           any_value(V_norm) AS z, count(*) AS w, any_value(RFM_score) AS rfm
    FROM prescribers GROUP BY R_score, F_score, V_score)
),
score_stats AS (
  SELECT avg(R_score) AS mr, stddev_pop(R_score) AS sr, avg(F_score) AS mf,
         stddev_pop(F_score) AS sf, avg(V_score) AS mv, stddev_pop(V_score) AS sv
  FROM prescribers
),
starts AS (
  SELECT s.k,
         CASE WHEN sr = 0 THEN 0.0 ELSE (s.t - mr) / sr END AS cx,
         CASE WHEN sf = 0 THEN 0.0 ELSE (s.t - mf) / sf END AS cy,
         CASE WHEN sv = 0 THEN 0.0 ELSE (s.t - mv) / sv END AS cz
  FROM score_stats, (VALUES (0, 4), (1, 3), (2, 2), (3, 1)) s(k, t)
),
lloyd AS (
  WITH RECURSIVE rounds(round, k, cx, cy, cz) AS (
    SELECT 0, k, cx, cy, cz FROM starts
    UNION ALL
    SELECT round + 1, k,
           coalesce(sum(CASE WHEN rn = 1 THEN w * x END) / sum(CASE WHEN rn = 1 THEN w END), cx),
           coalesce(sum(CASE WHEN rn = 1 THEN w * y END) / sum(CASE WHEN rn = 1 THEN w END), cy),
           coalesce(sum(CASE WHEN rn = 1 THEN w * z END) / sum(CASE WHEN rn = 1 THEN w END), cz)
    FROM (
      SELECT r.round, r.k, r.cx, r.cy, r.cz, p.x, p.y, p.z, p.w,
             row_number() OVER (PARTITION BY r.round, p.pid
                                ORDER BY (p.x - r.cx) * (p.x - r.cx) + (p.y - r.cy) * (p.y - r.cy)
                                         + (p.z - r.cz) * (p.z - r.cz), r.k) AS rn
      FROM rounds r, points p WHERE r.round < 300
    ) GROUP BY round, k, cx, cy, cz
  )
  SELECT k, cx, cy, cz FROM rounds WHERE round = 300
),
assigned AS (
  SELECT pid, R_score, F_score, V_score, x, y, z, w, rfm, k AS cluster FROM (
    SELECT p.*, l.k,
           row_number() OVER (PARTITION BY p.pid
                              ORDER BY (p.x - l.cx) * (p.x - l.cx) + (p.y - l.cy) * (p.y - l.cy)
                                       + (p.z - l.cz) * (p.z - l.cz), l.k) AS rn
    FROM points p, lloyd l) WHERE rn = 1
),
labels AS (
  SELECT cluster, prescribers, mean_rfm,
         ['High Priority', 'Growth', 'Maintenance', 'Dormant'][
           CAST(row_number() OVER (ORDER BY prescribers = 0, mean_rfm DESC NULLS LAST, cluster) AS INTEGER)
         ] AS segment
  FROM (
    SELECT c.k AS cluster, CAST(coalesce(sum(a.w), 0) AS BIGINT) AS prescribers,
           CAST(sum(a.w * CAST(a.rfm AS DECIMAL(9,3))) AS DOUBLE) / sum(a.w) AS mean_rfm
    FROM (VALUES (0), (1), (2), (3)) c(k) LEFT JOIN assigned a ON a.cluster = c.k
    GROUP BY c.k)
),
segmented AS (
  SELECT p.*, a.cluster, l.segment
  FROM prescribers p JOIN assigned a USING (R_score, F_score, V_score)
  JOIN labels l ON l.cluster = a.cluster
)"""

FINAL_CTE = """
final AS (
  SELECT s.npi, s.last_name, s.first_name, s.state, s.territory, s.specialty, s.recency_year,
         s.frequency, s.volume, s.brand_sov, s.R_score, s.F_score, s.V_score, s.RFM_score,
         s.cluster, s.segment, c.yoy_slope_pct, coalesce(c.trend, 'Single Year') AS trend
  FROM segmented s LEFT JOIN classified c USING (npi)
)"""

_SEGMENTED = (*_SCORING, SEGMENTS_CTE)
_FINAL = (*_SCORING, SEGMENTS_CTE, ANNUAL_CTE, YOY_CTE, FINAL_CTE)

KPI_SELECT = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM partd_claims) AS raw_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM clean) AS clean_rows,
       CAST(count(*) AS BIGINT) AS prescribers,
       100.0 * (1 - (SELECT count(*) FROM clean) / (SELECT count(*) FROM partd_claims)) AS pct_removed,
       CAST(count(*) FILTER (WHERE segment = 'High Priority') AS BIGINT) AS high_priority,
       CAST(count(*) FILTER (WHERE segment = 'Growth') AS BIGINT) AS growth,
       CAST(count(*) FILTER (WHERE segment = 'Maintenance') AS BIGINT) AS maintenance,
       CAST(count(*) FILTER (WHERE segment = 'Dormant') AS BIGINT) AS dormant,
       coalesce(CAST(sum(CAST(volume AS DECIMAL(18,2))) FILTER (WHERE segment = 'High Priority') AS DOUBLE), 0.0)
         AS hp_spend,
       100.0 * count(*) FILTER (WHERE segment = 'High Priority') / count(*) AS hp_pct_base,
       100.0 * coalesce(CAST(sum(CAST(volume AS DECIMAL(18,2))) FILTER (WHERE segment = 'High Priority') AS DOUBLE), 0.0)
         / CAST(sum(CAST(volume AS DECIMAL(18,2))) AS DOUBLE) AS hp_pct_spend,
       CAST(count(*) FILTER (WHERE segment = 'High Priority' AND trend = 'Growing') AS BIGINT) AS hp_growing,
       CAST(count(*) FILTER (WHERE segment = 'High Priority' AND trend = 'Declining') AS BIGINT) AS hp_declining,
       (SELECT CAST(count(*) AS BIGINT) FROM winback) AS winback_count,
       (SELECT coalesce(sum(recoverable_volume), 0.0) FROM winback) AS winback_value
FROM final"""

REFERENCE_SQL.update(
    {
        "segment_prescribers_fixed_start": _with(*_SEGMENTED)
        + " SELECT npi, cluster, segment FROM segmented",
        "segment_labels": _with(*_SEGMENTED)
        + " SELECT cluster, prescribers, mean_rfm, segment FROM labels WHERE prescribers > 0",
        "segment_summary": _with(*_SEGMENTED)
        + f"""
SELECT segment, CAST(count(*) AS BIGINT) AS prescribers,
       {_round_even('CAST(sum(CAST(RFM_score AS DECIMAL(9,3))) AS DOUBLE) / count(*)', 2)} AS avg_rfm,
       {_round_even('CAST(sum(CAST(volume AS DECIMAL(18,2))) AS DOUBLE) / count(*)', 2)} AS avg_volume
FROM segmented GROUP BY segment""",
        "segment_spend_share": _with(*_SEGMENTED)
        + """
SELECT segment, prescribers, 100.0 * prescribers / sum(prescribers) OVER () AS pct_of_base,
       CAST(spend AS DOUBLE) AS spend,
       100.0 * CAST(spend AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE) AS pct_of_spend
FROM (SELECT segment, CAST(count(*) AS BIGINT) AS prescribers,
             sum(CAST(volume AS DECIMAL(18,2))) AS spend FROM segmented GROUP BY segment)""",
        "check_segment_order": _with(*_SEGMENTED)
        + f""",
summary AS (
  SELECT segment, {_round_even('CAST(sum(CAST(RFM_score AS DECIMAL(9,3))) AS DOUBLE) / count(*)', 2)} AS avg_rfm
  FROM segmented GROUP BY segment)
SELECT 'segment_order' AS "check", observed,
       observed = 'High Priority,Growth,Maintenance,Dormant' AS passed
FROM (SELECT string_agg(segment, ',' ORDER BY avg_rfm DESC, segment) AS observed FROM summary)""",
        "segment_silhouette": _with(*_SEGMENTED)
        + """,
sizes AS (SELECT cluster, sum(w) AS n FROM assigned GROUP BY cluster),
pair_sums AS (
  SELECT a.pid, a.cluster AS ca, b.cluster AS cb,
         sum(b.w * sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))) AS s
  FROM assigned a, assigned b GROUP BY a.pid, a.cluster, b.cluster
),
per_point AS (
  SELECT ps.pid,
         max(CASE WHEN ps.cb = ps.ca THEN sz.n END) AS own_n,
         max(CASE WHEN ps.cb = ps.ca AND sz.n > 1 THEN ps.s / (sz.n - 1) END) AS a,
         min(CASE WHEN ps.cb <> ps.ca THEN ps.s / sz.n END) AS b
  FROM pair_sums ps JOIN sizes sz ON sz.cluster = ps.cb GROUP BY ps.pid
),
scored_points AS (
  SELECT p.w, CASE WHEN pp.own_n <= 1 OR pp.b IS NULL THEN 0.0
                   WHEN greatest(pp.a, pp.b) = 0 THEN 0.0
                   ELSE (pp.b - pp.a) / greatest(pp.a, pp.b) END AS s
  FROM per_point pp JOIN assigned p USING (pid)
)
SELECT CAST(sum(w) AS BIGINT) AS prescribers, sum(s * w) / sum(w) AS silhouette,
       sum(s * w) / sum(w) > 0.35 AS actionable FROM scored_points""",
        "build_trends": _with(*_FINAL) + " SELECT * FROM final",
        "segment_trend_counts": _with(*_FINAL)
        + " SELECT segment, trend, CAST(count(*) AS BIGINT) AS prescribers FROM final GROUP BY segment, trend",
    }
)
REFERENCE_SQL["late_arrival_profile"] = f"""
SELECT year,
       CAST(year(DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER)) - year
            AS INTEGER) AS arrival_lag,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(total_claim_count) AS BIGINT) AS claims
FROM partd_claims WHERE {VALID_LINE} GROUP BY ALL"""

REFERENCE_SQL["dashboard_cube"] = _with(CLEAN_LINES_CTE) + """
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END,
                 CASE WHEN grouping(territory) = 0 THEN 'territory' END,
                 CASE WHEN grouping(specialty) = 0 THEN 'specialty' END,
                 CASE WHEN grouping(drug_type) = 0 THEN 'drug_type' END) AS grouped_by,
       year, territory, specialty, drug_type, CAST(count(DISTINCT npi) AS BIGINT) AS hcp_count,
       CAST(sum(total_claim_count) AS BIGINT) AS total_claims,
       CAST(sum(CAST(total_drug_cost AS DECIMAL(18,2))) AS DOUBLE) AS total_drug_cost
FROM clean GROUP BY CUBE (year, territory, specialty, drug_type)"""
REFERENCE_SQL["delivery_reconciliation"] = f"""
WITH lines AS (
  SELECT *, {VALID_LINE} AS valid, row_number() OVER (PARTITION BY source_file, record_id) > 1 AS again
  FROM partd_claims)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE again) AS repeated,
       count(*) FILTER (WHERE NOT valid) AS rejected, count(*) FILTER (WHERE valid) AS accepted,
       CAST(coalesce(sum(total_claim_count) FILTER (WHERE valid), 0) AS BIGINT) AS accepted_claims,
       CAST(coalesce(sum(CASE WHEN valid THEN CAST(total_drug_cost AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS accepted_cost,
       CAST(coalesce(sum(total_claim_count) FILTER (WHERE valid AND again), 0) AS BIGINT) AS repeated_claims,
       CAST(coalesce(sum(CASE WHEN valid AND again THEN CAST(total_drug_cost AS DECIMAL(18,2)) END), 0) AS DOUBLE)
         AS repeated_cost,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM lines GROUP BY source_file"""
REFERENCE_SQL["brand_share_shift"] = _with(CLEAN_LINES_CTE) + f""",
yearly AS (
  SELECT npi, year, CAST(sum(total_claim_count) AS BIGINT) AS annual_claims,
         {_round_even("coalesce(sum(total_claim_count) FILTER (WHERE drug_type = 'brand'), 0)::DOUBLE / sum(total_claim_count)", 4)}
           AS brand_sov
  FROM clean GROUP BY npi, year)
SELECT *, lag(year) OVER w AS previous_year, brand_sov - lag(brand_sov) OVER w AS sov_change
FROM yearly WINDOW w AS (PARTITION BY npi ORDER BY year)"""
REFERENCE_SQL["drug_prescriber_flow"] = _with(CLEAN_LINES_CTE) + """,
uses AS (
  SELECT drug_name, npi, year, sum(total_claim_count) AS claims, sum(CAST(total_drug_cost AS DECIMAL(18,2))) AS spend
  FROM clean GROUP BY drug_name, npi, year),
moves AS (
  SELECT u.drug_name, u.year, u.claims, u.spend,
         CASE WHEN EXISTS (SELECT 1 FROM uses p WHERE p.drug_name = u.drug_name AND p.npi = u.npi AND p.year = u.year - 1)
              THEN 'kept'
              WHEN EXISTS (SELECT 1 FROM uses p WHERE p.drug_name = u.drug_name AND p.npi = u.npi AND p.year < u.year)
              THEN 'won back' ELSE 'new' END AS movement
  FROM uses u
  UNION ALL
  SELECT u.drug_name, u.year + 1, u.claims, u.spend, 'lost'
  FROM uses u ANTI JOIN uses n ON n.drug_name = u.drug_name AND n.npi = u.npi AND n.year = u.year + 1
  WHERE u.year < (SELECT max(year) FROM clean))
SELECT drug_name, year, movement, count(*) AS prescribers, CAST(sum(claims) AS BIGINT) AS claims, CAST(sum(spend) AS DOUBLE) AS spend
FROM moves GROUP BY ALL"""
REFERENCE_SQL["territory_call_plan"] = _with(*_FINAL, WINBACK_CTE.replace("with_trend", "final")) + """,
tracked AS (
  SELECT f.*, w.recoverable_volume, CASE WHEN w.npi IS NULL THEN 'visits' ELSE 're-engagement' END AS track
  FROM final f LEFT JOIN winback w USING (npi))
SELECT territory, track,
       row_number() OVER (PARTITION BY territory, track ORDER BY
         CASE WHEN track = 'visits' THEN list_position(['High Priority', 'Growth', 'Maintenance', 'Dormant'], segment) END,
         CASE WHEN track = 'visits' THEN RFM_score ELSE recoverable_volume END DESC, npi) AS position,
       npi, segment, trend,
       CASE WHEN track = 'visits' AND segment = 'High Priority'
            THEN CASE trend WHEN 'Growing' THEN 'accelerate' WHEN 'Declining' THEN 'protect' END END AS action
FROM tracked"""

_OTHER_RULES = VALID_LINE.replace("npi IS NOT NULL AND ", "")
REFERENCE_SQL["recover_unidentified_claims"] = f"""
WITH lines AS (
  SELECT *, nullif(lower({_strip('nppes_provider_last_org_name')}), '') AS last_key,
         nullif(lower({_strip('nppes_provider_state')}), '') AS state_key,
         nullif(lower({_strip('nppes_provider_first_name')}), '') AS first_key
  FROM partd_claims WHERE {_OTHER_RULES}),
names AS (
  SELECT DISTINCT o.last_key, o.state_key, o.first_key, k.npi
  FROM lines o JOIN lines k ON k.last_key = o.last_key AND k.state_key = o.state_key
   AND (o.first_key IS NULL OR k.first_key = o.first_key)
  WHERE o.npi IS NULL AND k.npi IS NOT NULL),
fits AS (SELECT last_key, state_key, first_key, count(*) AS fitting, min(npi) AS fit FROM names GROUP BY ALL)
SELECT o.record_id, coalesce(f.fitting, 0) AS candidates, CASE WHEN f.fitting = 1 THEN f.fit END AS npi,
       o.year, o.total_claim_count, o.total_drug_cost
FROM lines o LEFT JOIN fits f
  ON f.last_key = o.last_key AND f.state_key = o.state_key AND f.first_key IS NOT DISTINCT FROM o.first_key
WHERE o.npi IS NULL"""
REFERENCE_SQL["score_weight_backtest"] = _with(
    CLEAN_LINES_CTE.replace("clean AS", "all_years AS"),
    "clean AS (SELECT * FROM all_years WHERE year <= 2021)",
    ROLLUP_CTE,
    RANKS_CTE,
) + """,
spend AS (SELECT npi, sum(total_drug_cost) AS spend FROM all_years WHERE year = 2022 GROUP BY npi),
people AS (
  SELECT greatest(1, recency_year - 2017) AS r, F_score AS f, V_score AS v, coalesce(spend, 0) AS spend
  FROM rollup JOIN quartiles USING (npi) LEFT JOIN spend USING (npi)),
weights AS (
  SELECT CAST(5 * a.range AS INTEGER) AS wr, CAST(5 * b.range AS INTEGER) AS wf, CAST(100 - 5 * a.range - 5 * b.range AS INTEGER) AS wv
  FROM range(21) a, range(21) b WHERE a.range + b.range <= 20),
placed AS (
  SELECT wr, wf, wv, spend, count(*) OVER (PARTITION BY wr, wf) AS n,
         rank() OVER (PARTITION BY wr, wf ORDER BY wr * r + wf * f + wv * v DESC) - 1 AS better,
         count(*) OVER (PARTITION BY wr, wf, wr * r + wf * f + wv * v) AS alike
  FROM people, weights)
SELECT wr AS r_weight, wf AS f_weight, wv AS v_weight,
       100 * sum(spend * least(1, greatest(0, (n / 4 - better) / alike))) / nullif(sum(spend), 0) AS pct_captured,
       wr = 25 AND wf = 35 AS in_use
FROM placed GROUP BY wr, wf, wv"""
