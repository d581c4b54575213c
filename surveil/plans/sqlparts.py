"""SQL statements, in DuckDB's dialect, that restate what the jobs
compute.  Tests run them over the same Parquet tables (registered as views
under their table names) and compare with the Spark results; they are a
second, independent statement of the semantics, never used by the jobs.
"""

from __future__ import annotations


def trim_all(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def norm(x: str, accents: bool = True) -> str:
    inner = f"upper({trim_all(x)})"
    return f"strip_accents({inner})" if accents else inner


def pad(x: str, width: int) -> str:
    raw = f"regexp_replace({trim_all(x)}, '\\.0+$', '')"
    return (f"(CASE WHEN {x} IS NULL OR {raw} = '' THEN NULL "
            f"ELSE lpad({raw}, greatest({width}, length({raw}))::INTEGER, '0') END)")


def parse_date(x: str) -> str:
    t = trim_all(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
        f"THEN try_strptime({t}, '%d/%m/%Y') "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)"
    )


AGE_YEARS = (
    "(CASE WHEN edad IS NULL OR isnan(edad) OR edad < 0 THEN NULL "
    "WHEN uni_med = 1 THEN edad WHEN uni_med = 2 THEN edad / 12.0 "
    "WHEN uni_med = 3 THEN edad / 365.0 WHEN uni_med = 4 THEN edad / 8760.0 "
    "WHEN uni_med = 5 THEN edad / 525600.0 END)"
)

SEX = (f"(CASE WHEN upper({trim_all('sexo')}) IN ('M', '1') THEN 'M' "
       f"WHEN upper({trim_all('sexo')}) IN ('F', '2') THEN 'F' END)")

# Every form, typed; rows without a readable date are kept (case_date null).
TYPED_CASES = f"""
SELECT *, coalesce(onset_at, notified_at) AS case_date,
       year(coalesce(onset_at, notified_at))::INTEGER AS case_year,
       month(coalesce(onset_at, notified_at))::INTEGER AS case_month
FROM (
  SELECT notice_id, consecutive, cod_eve,
         regexp_extract(source_file, '(\\d{{4}})_\\d{{3}}', 1)::INTEGER AS src_year,
         src_row, source_file, ano, semana,
         {pad('cod_mun_n', 5)} AS unit_code,
         {pad('cod_dpto_n', 2)} AS region_code,
         {norm('departamento_notificacion')} AS region_name,
         {norm('municipio_notificacion')} AS unit_name,
         {norm('departamento_ocurrencia', accents=False)} AS occurrence_region,
         {parse_date('ini_sin')} AS onset_at,
         {parse_date('fec_not')} AS notified_at,
         {parse_date('fec_hos')} AS admitted_at,
         {AGE_YEARS} AS age_years,
         {SEX} AS sex,
         CASE WHEN cod_eve = 220 THEN 1 ELSE 0 END AS severe,
         area, tip_cas, pac_hos, con_fin, tip_ss, per_etn, estado_final_de_caso, received_at
  FROM notices
)
"""

CLEAN_CASES = f"SELECT * FROM ({TYPED_CASES}) WHERE case_date IS NOT NULL"

DEDUPED_CASES = f"""
SELECT * FROM ({CLEAN_CASES})
QUALIFY row_number() OVER (
  PARTITION BY consecutive
  ORDER BY CASE cod_eve WHEN 210 THEN 0 WHEN 220 THEN 1 ELSE 2 END, src_year, src_row, notice_id) = 1
"""


def monthly_counts(source: str) -> str:
    return f"""
SELECT unit_code AS cod_mpio, case_year AS ano, case_month AS mes,
       count(consecutive)::BIGINT AS casos_total,
       sum(CASE WHEN cod_eve = 210 THEN 1 ELSE 0 END)::BIGINT AS casos_regular,
       sum(CASE WHEN cod_eve = 220 THEN 1 ELSE 0 END)::BIGINT AS casos_grave,
       sum(CASE WHEN pac_hos = 1 THEN 1 ELSE 0 END)::BIGINT AS hospitalizaciones,
       sum(CASE WHEN con_fin = 2 THEN 1 ELSE 0 END)::BIGINT AS fallecidos
FROM ({source}) GROUP BY ALL
"""


def dense_panel(counts: str, first: int = 2007, last: int = 2024) -> str:
    return f"""
WITH k AS ({counts}),
units AS (SELECT DISTINCT cod_mpio FROM k WHERE ano BETWEEN {first} AND {last} AND cod_mpio IS NOT NULL),
cal AS (SELECT y::INTEGER AS ano, m::INTEGER AS mes FROM range({first}, {last + 1}) t(y), range(1, 13) s(m))
SELECT u.cod_mpio, c.ano, c.mes,
       coalesce(k.casos_total, 0)::BIGINT AS casos_total,
       coalesce(k.casos_regular, 0)::BIGINT AS casos_regular,
       coalesce(k.casos_grave, 0)::BIGINT AS casos_grave,
       coalesce(k.hospitalizaciones, 0)::BIGINT AS hospitalizaciones,
       coalesce(k.fallecidos, 0)::BIGINT AS fallecidos
FROM units u CROSS JOIN cal c LEFT JOIN k USING (cod_mpio, ano, mes)
"""


CASE_PANEL = dense_panel(monthly_counts(DEDUPED_CASES))


def excess_label(panel: str, percentile: float = 75, floor: float = 2) -> str:
    q = percentile / 100.0
    return f"""
SELECT *, CASE WHEN pct IS NOT NULL THEN greatest(pct, {float(floor)}) END AS umbral_exceso,
       CASE WHEN pct IS NOT NULL THEN (casos_total > greatest(pct, {float(floor)}))::INTEGER END AS exceso
FROM (
  SELECT *, CASE WHEN count(casos_total) OVER w >= 2 THEN quantile_cont(casos_total, {q}) OVER w END AS pct
  FROM ({panel})
  WINDOW w AS (PARTITION BY cod_mpio, mes ORDER BY ano RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""


POPULATION_LONG = f"""
SELECT cod_dpto, departamento, cod_mpio, municipio, ano, poblacion FROM (
  SELECT {pad('dp', 2)} AS cod_dpto, {trim_all('dpnom')} AS departamento,
         {pad('mpio', 5)} AS cod_mpio, {trim_all('dpmp')} AS municipio,
         ano::INTEGER AS ano, poblacion::BIGINT AS poblacion, row_no
  FROM population_series
  WHERE lower({trim_all('area_geografica')}) = 'total' AND mpio IS NOT NULL AND dp IS NOT NULL
    AND ano BETWEEN 2007 AND 2024
)
QUALIFY row_number() OVER (PARTITION BY cod_mpio, ano ORDER BY row_no) = 1
"""


# One value per band, pixel and calendar month: repeated readings once,
# masked values skipped, rain summed and other bands averaged.
PIXEL_MONTHLY_COMPOSITE = """
WITH d AS (SELECT DISTINCT band, pixel_id, ts, value FROM pixel_readings
           WHERE value IS NOT NULL AND NOT isnan(value))
SELECT band, pixel_id::BIGINT AS pixel_id, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month,
       CASE WHEN band = 'precipitation' THEN sum(value) ELSE avg(value) END AS value,
       count(*)::BIGINT AS n_images
FROM d GROUP BY 1, 2, 3, 4
"""


def _zonal_measure(band: str, factor: float, offset: float, digits: int) -> str:
    num = f"sum(CASE WHEN c.band = '{band}' THEN z.weight * c.value END)"
    den = f"nullif(sum(CASE WHEN c.band = '{band}' THEN z.weight END), 0)"
    return f"round_even(({num} / {den}) * {factor} + ({offset}), {digits})"


# Region-month climate for every zone and month 2007-2024, time first then
# space, rescaled and rounded half-even.
ZONAL_CLIMATE_MEANS = f"""
WITH c AS ({PIXEL_MONTHLY_COMPOSITE}),
z AS (SELECT DISTINCT band, pixel_id, zone, weight FROM zone_pixels),
m AS (
  SELECT z.zone AS departamento, c.year AS ano, c.month AS mes,
         {_zonal_measure('temperature_2m', 0.02, -273.15, 2)} AS temperatura_c,
         {_zonal_measure('precipitation', 1.0, 0.0, 2)} AS precipitacion_mm,
         {_zonal_measure('ndvi', 0.0001, 0.0, 4)} AS ndvi,
         {_zonal_measure('dewpoint_2m', 1.0, -273.15, 2)} AS dewpoint_c
  FROM c JOIN z USING (band, pixel_id) GROUP BY 1, 2, 3),
spine AS (SELECT zone AS departamento, y::INTEGER AS ano, k::INTEGER AS mes
          FROM (SELECT DISTINCT zone FROM zone_pixels), range(2007, 2025) t(y), range(1, 13) s(k))
SELECT spine.departamento, spine.ano, spine.mes, temperatura_c, precipitacion_mm, ndvi, dewpoint_c
FROM spine LEFT JOIN m USING (departamento, ano, mes)
"""


# Cases as the ingest stream stores them.
STREAM_CASE_INGEST = f"""
SELECT notice_id, consecutive, cod_eve, unit_code, case_year, case_month FROM ({CLEAN_CASES})
"""

# The first-received form of every case id.
FIRST_RECEIVED_CASES = """
SELECT consecutive, notice_id, received_at, cod_eve FROM notices WHERE consecutive IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY consecutive ORDER BY received_at, notice_id) = 1
"""


def weekly_counts(late_days: float = 60.0) -> str:
    """Forms per unit and notification week, forms received more than
    ``late_days`` after notification left out."""
    return f"""
SELECT unit_code, date_trunc('week', notified_at)::TIMESTAMP AS week_start,
       count(*)::BIGINT AS n, count(*) FILTER (WHERE cod_eve = 220)::BIGINT AS n_severe
FROM ({CLEAN_CASES})
WHERE notified_at IS NOT NULL
  AND (epoch_us(received_at) - epoch_us(notified_at)) / 86400000000.0 <= {late_days}
GROUP BY 1, 2
"""


# Unit-months whose running count of forms, in arrival order, exceeds the
# seasonal threshold: when it first did, and the month's final count.
OUTBREAK_ALERTS = f"""
WITH t AS (SELECT cod_mpio, ano, mes, umbral_exceso FROM ({excess_label(CASE_PANEL)})
           WHERE umbral_exceso IS NOT NULL),
f AS (SELECT unit_code AS cod_mpio, case_year AS ano, case_month AS mes, received_at,
             row_number() OVER (PARTITION BY unit_code, case_year, case_month
                                ORDER BY received_at, notice_id) AS k,
             count(*) OVER (PARTITION BY unit_code, case_year, case_month) AS total
      FROM ({CLEAN_CASES}) WHERE consecutive IS NOT NULL)
SELECT t.cod_mpio, t.ano, t.mes, t.umbral_exceso, min(f.received_at) AS alert_at,
       max(f.total)::BIGINT AS final_count
FROM t JOIN f USING (cod_mpio, ano, mes)
WHERE f.k > t.umbral_exceso
GROUP BY 1, 2, 3, 4
"""


# Monthly counts over every form with a readable date, no deduplication.
MONTHLY_COUNTS_ALL_FORMS = f"""
SELECT unit_code AS cod_mpio, case_year AS ano, case_month AS mes,
       count(consecutive)::BIGINT AS casos_total,
       sum(CASE WHEN cod_eve = 220 THEN 1 ELSE 0 END)::BIGINT AS casos_grave
FROM ({CLEAN_CASES}) GROUP BY ALL
"""

# Stacked yearly files: every form with its cohort and file order.
HARMONIZED_CASES = """
SELECT notice_id, consecutive, cod_eve,
       regexp_extract(source_file, '(\\d{4})_\\d{3}', 1)::INTEGER AS src_year, src_row, source_file
FROM notices
"""

# Two cohort extracts stacked on their shared columns.
SHARED_COLUMNS_STACK = "SELECT * EXCLUDE (fec_def, fecha_nto, tip_ss) FROM notices"


# ---------------------------------------------------------------- descriptive statements

# Count and share of clean cases per reported year.
FREQUENCY_BY_YEAR = f"""
SELECT CAST(ano AS VARCHAR) AS value, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_CASES}) WHERE ano IS NOT NULL GROUP BY ano
"""

# Clean cases per cohort, reported year and reported week.
EPIDEMIC_CURVE = f"""
SELECT cod_eve, ano, semana, count(*)::BIGINT AS n
FROM ({CLEAN_CASES}) WHERE ano IS NOT NULL AND semana IS NOT NULL GROUP BY 1, 2, 3
"""

# Mean cases per week over the cohort's distinct years.
SEASONAL_WEEKLY_PROFILE = f"""
WITH e AS ({EPIDEMIC_CURVE}),
y AS (SELECT cod_eve, count(DISTINCT ano) AS years FROM e GROUP BY 1)
SELECT cod_eve, semana, sum(n) / any_value(years) AS mean_cases FROM e JOIN y USING (cod_eve) GROUP BY 1, 2
"""

# Each week's percentage of its cohort-year.
WEEKLY_SHARE_OF_YEAR = f"""
SELECT cod_eve, ano, semana, n * 100.0 / sum(n) OVER (PARTITION BY cod_eve, ano) AS pct FROM ({EPIDEMIC_CURVE})
"""

# The week with most cases per cohort and year, smaller week on ties.
PEAK_WEEK_PER_YEAR = f"""
SELECT cod_eve, ano, semana, n FROM ({EPIDEMIC_CURVE})
QUALIFY row_number() OVER (PARTITION BY cod_eve, ano ORDER BY n DESC, semana) = 1
"""

# Cases, deaths, fatality and admission percentages per reported year.
OUTCOME_RATES_BY_YEAR = f"""
SELECT CAST(ano AS VARCHAR) AS grp, count(*)::BIGINT AS cases,
       count(*) FILTER (WHERE con_fin = 2)::BIGINT AS deaths,
       count(*) FILTER (WHERE con_fin = 2) * 100.0 / count(*) AS fatality_pct,
       count(*) FILTER (WHERE pac_hos = 1) * 100.0 / count(*) AS admitted_pct
FROM ({CLEAN_CASES}) WHERE ano IS NOT NULL GROUP BY ano
"""

# Repeated case ids of the raw forms with their row counts.
DUPLICATE_CASE_IDS = """
SELECT consecutive AS key_value, count(*)::BIGINT AS n FROM notices GROUP BY consecutive HAVING count(*) > 1
"""

CODE_COLUMNS = ["cod_eve", "uni_med", "sexo", "area", "tip_cas", "pac_hos", "con_fin", "tip_ss", "per_etn",
                "estado_final_de_caso", "semana"]

# Distinct raw values of the coded fields, nulls included.
DISTINCT_CODE_DOMAINS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*)::BIGINT AS n FROM notices GROUP BY 2"
    for c in CODE_COLUMNS)

# Reported year by sex, zero-filled over every pair of seen values.
CROSSTAB_YEAR_SEX = f"""
WITH c AS ({CLEAN_CASES}),
r AS (SELECT DISTINCT CAST(ano AS VARCHAR) AS v FROM c WHERE ano IS NOT NULL),
k AS (SELECT DISTINCT sex AS v FROM c WHERE sex IS NOT NULL),
m AS (SELECT CAST(ano AS VARCHAR) AS r, sex AS k, count(*) AS n FROM c
      WHERE ano IS NOT NULL AND sex IS NOT NULL GROUP BY 1, 2)
SELECT r.v AS row_value, k.v AS col_value, coalesce(m.n, 0)::BIGINT AS n
FROM r CROSS JOIN k LEFT JOIN m ON m.r = r.v AND m.k = k.v
"""

# Case type percentages within each reported year.
CASE_TYPE_ROW_PERCENT = f"""
SELECT ano, CAST(tip_cas AS VARCHAR) AS value, count(*)::BIGINT AS n,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY ano) AS pct
FROM ({CLEAN_CASES}) WHERE tip_cas IS NOT NULL AND ano IS NOT NULL GROUP BY 1, 2
"""


def top_regions(k: int = 15) -> str:
    """The k regions of occurrence with most clean cases."""
    return f"""
SELECT row_number() OVER (ORDER BY n DESC, region)::INTEGER AS rank, region, n FROM (
  SELECT occurrence_region AS region, count(*)::BIGINT AS n FROM ({CLEAN_CASES})
  WHERE occurrence_region IS NOT NULL GROUP BY 1)
QUALIFY rank <= {k}
"""


def top_regions_per_year(k: int = 10) -> str:
    """The k regions of occurrence with most clean cases in each year."""
    return f"""
SELECT ano, row_number() OVER (PARTITION BY ano ORDER BY n DESC, region)::INTEGER AS rank, region, n FROM (
  SELECT ano, occurrence_region AS region, count(*)::BIGINT AS n FROM ({CLEAN_CASES})
  WHERE occurrence_region IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= {k}
"""


# Regular, severe and total cases and rates for every study year.
NATIONAL_INCIDENCE = f"""
WITH c AS (SELECT ano, count(*) FILTER (WHERE cod_eve = 210) AS reg, count(*) FILTER (WHERE cod_eve = 220) AS sev,
                  count(*) AS tot FROM ({CLEAN_CASES}) GROUP BY ano),
p AS (SELECT ano, sum(poblacion) AS pop FROM ({POPULATION_LONG}) GROUP BY ano),
y AS (SELECT t::INTEGER AS ano FROM range(2007, 2025) r(t))
SELECT y.ano, coalesce(reg, 0)::BIGINT AS regular, coalesce(sev, 0)::BIGINT AS severe,
       coalesce(tot, 0)::BIGINT AS total, pop::BIGINT AS population,
       CASE WHEN pop > 0 THEN coalesce(reg, 0) / pop * 100000 END AS rate_regular,
       CASE WHEN pop > 0 THEN coalesce(sev, 0) / pop * 100000 END AS rate_severe,
       CASE WHEN pop > 0 THEN coalesce(tot, 0) / pop * 100000 END AS rate_total
FROM y LEFT JOIN c USING (ano) LEFT JOIN p USING (ano)
"""

# Population summed to regions and to the nation per year.
POPULATION_TOTALS = f"""
WITH p AS ({POPULATION_LONG})
SELECT 'region' AS level, cod_dpto, ano, sum(poblacion)::BIGINT AS population FROM p GROUP BY cod_dpto, ano
UNION ALL
SELECT 'nation' AS level, NULL AS cod_dpto, ano, sum(poblacion)::BIGINT AS population FROM p GROUP BY ano
"""

# Per unit summary of the dense monthly panel.
UNIT_SERIES_SUMMARY = f"""
SELECT cod_mpio, count(*)::BIGINT AS n_months, count(*) FILTER (WHERE casos_total > 0)::BIGINT AS months_with_cases,
       count(*) FILTER (WHERE casos_total = 0) * 100.0 / count(*) AS pct_zero,
       sum(casos_total)::BIGINT AS total, avg(casos_total) AS mean, max(casos_total)::BIGINT AS max,
       sum(casos_grave)::BIGINT AS total_severe
FROM ({CASE_PANEL}) GROUP BY cod_mpio
"""

# Forms per reported year, how many arrived over 60 days after notification, and the longest delay.
LATE_NOTICES = f"""
SELECT ano, count(*)::BIGINT AS n, count(*) FILTER (WHERE late > 60)::BIGINT AS n_late,
       max(late)::INTEGER AS max_lateness
FROM (SELECT ano, floor((epoch_us(received_at) - epoch_us(notified_at)) / 86400000000.0) AS late
      FROM ({TYPED_CASES}) WHERE notified_at IS NOT NULL)
GROUP BY ano
"""

# The first form of every case id, as the panel builder keeps it.
DEDUPED_CASE_ROWS = f"""
SELECT notice_id, consecutive, cod_eve, unit_code, case_year, case_month FROM ({DEDUPED_CASES})
"""


# ---------------------------------------------------------------- panel and population statements

# Unit-year population read from the wide sheet, codes repaired, nulls kept.
POPULATION_FROM_WIDE = f"""
WITH w AS (SELECT * FROM population_wide WHERE dp IS NOT NULL AND cod_mpio IS NOT NULL),
u AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^pob_'))))
SELECT {pad('dp', 2)} AS cod_dpto, {pad('cod_mpio', 5)} AS cod_mpio, nom_mpio AS municipio,
       CAST(substr(col, 5) AS INTEGER) AS ano, value::BIGINT AS poblacion
FROM u WHERE CAST(substr(col, 5) AS INTEGER) BETWEEN 2007 AND 2024
"""

# The dense panel with unit-year population and incidence per 100,000.
PANEL_INCIDENCE = f"""
SELECT p.cod_mpio, p.ano, p.mes, p.casos_total, q.poblacion,
       CASE WHEN q.poblacion > 0 THEN p.casos_total / q.poblacion * 100000 END AS incidencia_x100k
FROM ({CASE_PANEL}) p LEFT JOIN ({POPULATION_LONG}) q USING (cod_mpio, ano)
"""

# Percentage change of unit population across the source break years.
POPULATION_SOURCE_BREAK = f"""
WITH p AS ({POPULATION_LONG}),
pairs AS (SELECT * FROM (VALUES (2017, 2018), (2020, 2021)) t(year_from, year_to))
SELECT e.cod_mpio, pairs.year_from, pairs.year_to,
       CASE WHEN e.poblacion <> 0 AND l.poblacion IS NOT NULL
            THEN round_even((l.poblacion - e.poblacion) / e.poblacion * 100.0, 2) END AS pct_change
FROM pairs JOIN p e ON e.ano = pairs.year_from JOIN p l ON l.ano = pairs.year_to AND l.cod_mpio = e.cod_mpio
"""

# Unit-months above the unit's mean plus two sample sd, for counts and rates.
SIGMA_LABELS = f"""
WITH q AS (SELECT c.*, CASE WHEN w.poblacion > 0 THEN c.casos_total / w.poblacion * 100000 END AS tasa_incidencia
           FROM ({CASE_PANEL}) c LEFT JOIN ({POPULATION_FROM_WIDE}) w USING (cod_mpio, ano)),
r AS (SELECT *, avg(casos_total) OVER u + 2 * coalesce(stddev_samp(casos_total) OVER u, 0) AS umbral_casos,
             avg(tasa_incidencia) OVER u + 2 * coalesce(stddev_samp(tasa_incidencia) OVER u, 0) AS umbral_tasa
      FROM q WINDOW u AS (PARTITION BY cod_mpio))
SELECT cod_mpio, ano, mes, casos_total, umbral_casos,
       CASE WHEN casos_total > umbral_casos THEN 1 ELSE 0 END AS brote_casos,
       tasa_incidencia, umbral_tasa, CASE WHEN tasa_incidencia > umbral_tasa THEN 1 ELSE 0 END AS brote_tasa
FROM r
"""


def label_rule_prevalence(rules=((75, 0), (75, 2), (90, 0))) -> str:
    """Label prevalence per rule and unit, and per rule over all units."""
    parts = "\nUNION ALL\n".join(
        f"SELECT {p} AS percentile, {f} AS floor, cod_mpio, exceso FROM ({excess_label(CASE_PANEL, p, f)})"
        for p, f in rules)
    return f"""
WITH r AS ({parts})
SELECT percentile, floor, cod_mpio, n_labelled, n_positive,
       CASE WHEN n_labelled > 0 THEN n_positive / n_labelled END AS prevalence
FROM (SELECT percentile, floor, cod_mpio, count(exceso)::BIGINT AS n_labelled,
             count(*) FILTER (WHERE exceso = 1)::BIGINT AS n_positive
      FROM r GROUP BY GROUPING SETS ((percentile, floor, cod_mpio), (percentile, floor)))
"""


# The most frequent (region code, region name, unit name) of each unit.
CANONICAL_UNIT_NAMES = f"""
SELECT unit_code AS cod_mpio, region_code AS cod_dpto, region_name AS departamento, unit_name AS municipio, n
FROM (SELECT unit_code, region_code, region_name, unit_name, count(*)::BIGINT AS n FROM ({CLEAN_CASES})
      WHERE unit_code IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY unit_code ORDER BY n DESC, region_name, unit_name) = 1
"""

# Cases by sex in seventeen age bands, empty bands kept.
AGE_SEX_PYRAMID = f"""
WITH b AS (SELECT lo, CASE WHEN lo = 80 THEN '80+' ELSE lo || '-' || (lo + 4) END AS band,
                  (lo // 5 + 1)::INTEGER AS ordinal, CASE WHEN lo = 80 THEN 120 ELSE lo + 5 END AS hi
           FROM range(0, 85, 5) t(lo)),
c AS (SELECT age_years, sex FROM ({CLEAN_CASES}) WHERE age_years IS NOT NULL AND sex IS NOT NULL)
SELECT band, ordinal, count(*) FILTER (WHERE sex = 'M')::BIGINT AS male,
       count(*) FILTER (WHERE sex = 'F')::BIGINT AS female
FROM b LEFT JOIN c ON c.age_years >= b.lo AND c.age_years < b.hi GROUP BY band, ordinal
"""

# Whole days from onset to admission of severe cases, kept between 0 and 30.
ONSET_TO_ADMISSION = f"""
WITH d AS (SELECT floor((epoch_us(admitted_at) - epoch_us(onset_at)) / 86400000000.0) AS delay
           FROM ({CLEAN_CASES}) WHERE cod_eve = 220 AND onset_at IS NOT NULL AND admitted_at IS NOT NULL)
SELECT count(*)::BIGINT AS n, quantile_cont(delay, 0.5) AS median, avg(delay) AS mean,
       min(delay)::INTEGER AS min, max(delay)::INTEGER AS max
FROM d WHERE delay BETWEEN 0 AND 30
"""

# Class counts and prevalence of the seasonal label per year and overall.
LABEL_BALANCE = f"""
SELECT ano, n_neg, n_pos, CASE WHEN n_pos > 0 THEN n_neg / n_pos END AS ratio,
       n_pos / (n_neg + n_pos) AS prevalence
FROM (SELECT ano, count(*) FILTER (WHERE exceso = 0)::BIGINT AS n_neg, count(*) FILTER (WHERE exceso = 1)::BIGINT AS n_pos
      FROM ({excess_label(CASE_PANEL)}) WHERE exceso IS NOT NULL GROUP BY GROUPING SETS ((ano), ()))
"""

# The first 80% of the panel's months train, the rest test.
SPLIT_BY_FRACTION = f"""
WITH p AS (SELECT cod_mpio, ano, mes FROM ({CASE_PANEL})),
n AS (SELECT ano, mes, row_number() OVER (ORDER BY ano, mes) AS pos, count(*) OVER () AS m
      FROM (SELECT DISTINCT ano, mes FROM p))
SELECT cod_mpio, ano, mes, CASE WHEN pos <= floor(0.8 * m) THEN 'train' ELSE 'test' END AS split
FROM p JOIN n USING (ano, mes)
"""


def _spearman(pairs: str, group: str) -> str:
    """Spearman correlation per group of (group..., x, y) rows: average ranks
    over complete pairs, then Pearson; null for a constant side."""
    return f"""
WITH c AS (SELECT * FROM ({pairs}) WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT {group},
             rank() OVER (PARTITION BY {group} ORDER BY x) + (count(*) OVER (PARTITION BY {group}, x) - 1) / 2.0 AS rx,
             rank() OVER (PARTITION BY {group} ORDER BY y) + (count(*) OVER (PARTITION BY {group}, y) - 1) / 2.0 AS ry
      FROM c)
SELECT {group}, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS rho
FROM r GROUP BY {group}
"""


# Spearman correlation of each unit's monthly cases with their values 1, 2, 3, 6 and 12 months earlier.
CASE_AUTOCORRELATION = _spearman("\nUNION ALL\n".join(
    f"SELECT cod_mpio, {k}::INTEGER AS lag, casos_total::DOUBLE AS x, "
    f"(lag(casos_total, {k}) OVER (PARTITION BY cod_mpio ORDER BY ano, mes))::DOUBLE AS y FROM ({CASE_PANEL})"
    for k in (1, 2, 3, 6, 12)), "cod_mpio, lag")


# ---------------------------------------------------------------- climate-joined panel and features

MEASURES = ["temperatura_c", "precipitacion_mm", "ndvi", "dewpoint_c"]
LAG_SOURCES = MEASURES + ["casos_total", "incidencia_x100k"]


def most_frequent_per_unit(column: str, alias: str) -> str:
    """Each notification unit's most frequent non-null value of a cleaned
    column (ties: smallest)."""
    return f"""
SELECT unit_code AS cod_mpio, {column} AS {alias} FROM (
  SELECT unit_code, {column}, count(*) AS n FROM ({CLEAN_CASES})
  WHERE {column} IS NOT NULL AND unit_code IS NOT NULL GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY unit_code ORDER BY n DESC, {column}) = 1
"""


# Region climate keyed by the normalised region name, copies collapsed.
CLIMATE_BY_REGION = f"""
SELECT {norm('departamento')} AS dpto_clima, ano, mes, {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
FROM (SELECT DISTINCT * FROM climate_monthly) GROUP BY 1, 2, 3
"""


def with_climate(panel: str) -> str:
    """A panel with each unit's region key and that region's climate."""
    return f"""
SELECT p.*, r.dpto_clima, {", ".join(f"c.{m}" for m in MEASURES)}
FROM ({panel}) p
LEFT JOIN ({most_frequent_per_unit('region_name', 'dpto_clima')}) r ON r.cod_mpio = p.cod_mpio
LEFT JOIN ({CLIMATE_BY_REGION}) c ON c.dpto_clima = r.dpto_clima AND c.ano = p.ano AND c.mes = p.mes
"""


def with_incidence(panel: str) -> str:
    return f"""
SELECT p.*, q.poblacion,
       CASE WHEN q.poblacion > 0 THEN p.casos_total / q.poblacion * 100000 END AS incidencia_x100k
FROM ({panel}) p LEFT JOIN ({POPULATION_LONG}) q ON q.cod_mpio = p.cod_mpio AND q.ano = p.ano
"""


def with_lags(panel: str, sources=tuple(LAG_SOURCES), within_year: bool = False) -> str:
    """Lags 1-3 and the mean of the current and two previous months per unit."""
    part = "cod_mpio, ano" if within_year else "cod_mpio"
    cols = []
    for c in sources:
        for k in (1, 2, 3):
            cols.append(f"lag({c}, {k}) OVER w AS {c}_lag{k}")
        cols.append(f"avg({c}) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS {c}_mm3")
    return f"""
SELECT *, {", ".join(cols)} FROM ({panel})
WINDOW w AS (PARTITION BY {part} ORDER BY ano, mes)
"""


# Every unit-month with its region key and climate.
PANEL_CLIMATE = f"""
SELECT cod_mpio, ano, mes, dpto_clima, {", ".join(MEASURES)} FROM ({with_climate(CASE_PANEL)})
"""

LAG_COLUMNS = [f"{c}_{s}" for c in LAG_SOURCES for s in ("lag1", "lag2", "lag3", "mm3")]

# Lags and moving means across year ends of climate, cases and incidence.
PANEL_LAGS = f"""
SELECT cod_mpio, ano, mes, {", ".join(LAG_COLUMNS)} FROM ({with_lags(with_incidence(with_climate(CASE_PANEL)))})
"""

WITHIN_YEAR_SOURCES = ["casos_total"] + MEASURES

# Lags and moving means that restart every January.
WITHIN_YEAR_LAGS = f"""
SELECT cod_mpio, ano, mes, {", ".join(f"{c}_{s}" for c in WITHIN_YEAR_SOURCES for s in ("lag1", "lag2", "lag3", "mm3"))}
FROM ({with_lags(with_climate(CASE_PANEL), WITHIN_YEAR_SOURCES, within_year=True)})
"""

# Cases of the study years deduplicated after the year filter.
FOCUS_DEDUPED = f"""
SELECT * FROM ({CLEAN_CASES}) WHERE case_year BETWEEN 2007 AND 2024
QUALIFY row_number() OVER (
  PARTITION BY consecutive
  ORDER BY CASE cod_eve WHEN 210 THEN 0 WHEN 220 THEN 1 ELSE 2 END, src_year, src_row, notice_id) = 1
"""

COUNT_COLUMNS = ["casos_total", "casos_regular", "casos_grave", "hospitalizaciones", "fallecidos"]
FOCUS_COLUMNS = (["cod_mpio", "ano", "mes", "municipio"] + COUNT_COLUMNS + ["dpto_clima"] + MEASURES
                 + ["poblacion", "incidencia_x100k", "umbral_exceso", "exceso"] + LAG_COLUMNS)

_FOCUS_BASE = f"""
SELECT p.*, u.municipio FROM ({dense_panel(monthly_counts(FOCUS_DEDUPED))}) p
LEFT JOIN ({most_frequent_per_unit('unit_name', 'municipio')}) u ON u.cod_mpio = p.cod_mpio
"""

# The labelled 42-column monthly panel of every unit with cases.
FOCUS_PANEL = f"""
SELECT {", ".join(FOCUS_COLUMNS)} FROM ({with_lags(excess_label(with_incidence(with_climate(_FOCUS_BASE))))})
"""

FEATURES = (MEASURES + [f"{m}_lag{k}" for m in MEASURES for k in (1, 2, 3)] + [f"{m}_mm3" for m in MEASURES]
            + [f"casos_total_lag{k}" for k in (1, 2, 3)] + [f"incidencia_x100k_lag{k}" for k in (1, 2, 3)]
            + ["mes_sin", "mes_cos"])


def feature_rows(extra=()) -> str:
    """Complete rows of the 28 features with label and split."""
    cols = ", ".join(["cod_mpio", "ano", "mes", "exceso", "split"] + FEATURES + list(extra))
    complete = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES + ["exceso"])
    return f"""
SELECT {cols} FROM (
  SELECT *, sin(2 * pi() * mes / 12) AS mes_sin, cos(2 * pi() * mes / 12) AS mes_cos,
         CASE WHEN ano < 2020 THEN 'train' ELSE 'test' END AS split
  FROM ({FOCUS_PANEL}))
WHERE {complete}
"""


FEATURE_MATRIX = feature_rows()

# Stand-in scores on test rows: last month's cases ('lag1') and their
# three-month mean ('mm3') mapped through x / (x + 2).
STANDIN_PREDICTIONS = f"""
SELECT cod_mpio, ano, mes, model, exceso AS y, score, (score > 0.5)::INTEGER AS pred FROM (
  SELECT cod_mpio, ano, mes, exceso, 'lag1' AS model, casos_total_lag1 / (casos_total_lag1 + 2.0) AS score
  FROM ({feature_rows(['casos_total_mm3'])}) WHERE split = 'test'
  UNION ALL
  SELECT cod_mpio, ano, mes, exceso, 'mm3' AS model, casos_total_mm3 / (casos_total_mm3 + 2.0) AS score
  FROM ({feature_rows(['casos_total_mm3'])}) WHERE split = 'test')
"""

CONFUSION_BY_UNIT_MODEL = f"""
SELECT cod_mpio, model, count(*) FILTER (WHERE y = 1 AND pred = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE y = 0 AND pred = 1)::BIGINT AS fp,
       count(*) FILTER (WHERE y = 0 AND pred = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE y = 1 AND pred = 0)::BIGINT AS fn
FROM ({STANDIN_PREDICTIONS}) GROUP BY 1, 2
"""


def _metrics(cells: str, keys: str) -> str:
    return f"""
SELECT {keys}, tp, fp, tn, fn,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0.0) AS accuracy
FROM ({cells})
"""


BINARY_METRICS = f"""
SELECT cod_mpio, model, precision, recall, f1, accuracy FROM ({_metrics(CONFUSION_BY_UNIT_MODEL, "cod_mpio, model")})
"""

POOLED_METRICS = _metrics(f"""
SELECT model, sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp, sum(tn)::BIGINT AS tn, sum(fn)::BIGINT AS fn
FROM ({CONFUSION_BY_UNIT_MODEL}) GROUP BY model""", "model")

PERSISTENCE_BASELINE = _metrics(f"""
SELECT cod_mpio, count(*) FILTER (WHERE exceso = 1 AND casos_total_lag1 > 2)::BIGINT AS tp,
       count(*) FILTER (WHERE exceso = 0 AND casos_total_lag1 > 2)::BIGINT AS fp,
       count(*) FILTER (WHERE exceso = 0 AND NOT casos_total_lag1 > 2)::BIGINT AS tn,
       count(*) FILTER (WHERE exceso = 1 AND NOT casos_total_lag1 > 2)::BIGINT AS fn
FROM ({FEATURE_MATRIX}) WHERE split = 'test' GROUP BY cod_mpio""", "cod_mpio")

# Area under the ROC curve per unit and model, ties counting half.
ROC_AUC = f"""
WITH p AS (SELECT * FROM ({STANDIN_PREDICTIONS}) WHERE score IS NOT NULL),
pairs AS (
  SELECT a.cod_mpio, a.model,
         sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM p a JOIN p b ON a.cod_mpio = b.cod_mpio AND a.model = b.model AND a.y = 1 AND b.y = 0
  GROUP BY 1, 2),
totals AS (SELECT cod_mpio, model, count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn
           FROM p GROUP BY 1, 2)
SELECT t.cod_mpio, t.model, CASE WHEN np > 0 AND nn > 0 THEN coalesce(wins, 0) / (np * nn) END AS auc
FROM totals t LEFT JOIN pairs USING (cod_mpio, model)
"""

MODEL_LEADERBOARD = f"""
SELECT m.cod_mpio, m.model, m.f1, a.auc,
       row_number() OVER (PARTITION BY m.cod_mpio ORDER BY m.f1 DESC NULLS LAST, m.model) = 1 AS best_f1,
       row_number() OVER (PARTITION BY m.cod_mpio ORDER BY a.auc DESC NULLS LAST, m.model) = 1 AS best_auc
FROM ({BINARY_METRICS}) m LEFT JOIN ({ROC_AUC}) a USING (cod_mpio, model)
"""

GOAL_CHECK = f"""
SELECT cod_mpio, model, precision > 0.43 AND recall > 0.60 AS meets,
       count(*) FILTER (WHERE precision > 0.43 AND recall > 0.60) OVER (PARTITION BY model) AS n_meeting
FROM ({BINARY_METRICS})
"""

# ROC points of the 'mm3' scores over all test rows, with the origin.
ROC_CURVE = f"""
WITH p AS (SELECT * FROM ({STANDIN_PREDICTIONS}) WHERE model = 'mm3' AND score IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn FROM p),
s AS (SELECT DISTINCT score FROM p)
SELECT s.score AS threshold,
       CASE WHEN np > 0 AND nn > 0 THEN (SELECT count(*) FROM p WHERE y = 0 AND p.score >= s.score) / nn END AS fpr,
       CASE WHEN np > 0 AND nn > 0 THEN (SELECT count(*) FROM p WHERE y = 1 AND p.score >= s.score) / np END AS tpr
FROM s, t
UNION ALL
SELECT NULL, CASE WHEN np > 0 AND nn > 0 THEN 0.0 END, CASE WHEN np > 0 AND nn > 0 THEN 0.0 END FROM t
"""


# ---------------------------------------------------------------- regional and model-input statements

# Clean cases per region of occurrence and year over that region's population.
REGIONAL_INCIDENCE = f"""
WITH c AS (SELECT occurrence_region AS region, ano, count(*)::BIGINT AS cases FROM ({CLEAN_CASES})
           WHERE occurrence_region IS NOT NULL GROUP BY 1, 2),
p AS (SELECT upper(departamento) AS region, ano, sum(poblacion)::BIGINT AS population FROM ({POPULATION_LONG}) GROUP BY 1, 2)
SELECT c.region, c.ano, c.cases, p.population,
       CASE WHEN p.population > 0 THEN c.cases / p.population * 100000 END AS rate
FROM c LEFT JOIN p ON p.region = c.region AND p.ano = c.ano
"""

# Region × year counts of the 20 leading regions, every year present.
TOP_REGION_YEAR_MATRIX = f"""
WITH t AS ({top_regions(20)}),
y AS (SELECT DISTINCT ano FROM ({CLEAN_CASES}) WHERE ano IS NOT NULL),
c AS (SELECT occurrence_region AS region, ano, count(*) AS n FROM ({CLEAN_CASES}) GROUP BY 1, 2)
SELECT t.rank, t.region, y.ano, coalesce(c.n, 0)::BIGINT AS n
FROM t CROSS JOIN y LEFT JOIN c ON c.region = t.region AND c.ano = y.ano
"""

# Regular cases per region, year and notification month beside that region-month's climate.
REGION_CASES_CLIMATE = f"""
WITH c AS (SELECT occurrence_region AS region, ano, month(notified_at)::INTEGER AS mes, count(*)::BIGINT AS cases
           FROM ({CLEAN_CASES}) WHERE cod_eve = 210 AND occurrence_region IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT * FROM climate_monthly)
SELECT c.region, c.ano, c.mes, c.cases, {", ".join(f"k.{m}" for m in MEASURES)}
FROM c JOIN k ON upper(k.departamento) = c.region AND k.ano = c.ano AND k.mes = c.mes
"""

# National monthly climate means beside regular and severe counts.
NATIONAL_CLIMATE_SERIES = f"""
WITH k AS (SELECT ano, mes, {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
           FROM (SELECT DISTINCT * FROM climate_monthly) GROUP BY 1, 2),
c AS (SELECT ano, month(notified_at) AS mes, count(*) FILTER (WHERE cod_eve = 210) AS regular,
             count(*) FILTER (WHERE cod_eve = 220) AS severe FROM ({CLEAN_CASES}) GROUP BY 1, 2)
SELECT k.ano, k.mes, {", ".join(f"k.{m}" for m in MEASURES)},
       coalesce(c.regular, 0)::BIGINT AS regular, coalesce(c.severe, 0)::BIGINT AS severe
FROM k LEFT JOIN c ON c.ano = k.ano AND c.mes = k.mes
"""

# Per unit, Spearman correlation of monthly cases with each climate measure at lags 0 to 3.
LAGGED_SPEARMAN = _spearman("\nUNION ALL\n".join(
    f"SELECT cod_mpio, '{m}' AS variable, {k}::INTEGER AS lag, casos_total::DOUBLE AS x, "
    f"{m if k == 0 else f'{m}_lag{k}'}::DOUBLE AS y FROM ({with_lags(with_climate(CASE_PANEL), MEASURES)})"
    for m in MEASURES for k in (0, 1, 2, 3)), "cod_mpio, variable, lag")

# Latest known population and total cases per unit.
UNIT_SNAPSHOT = f"""
SELECT cod_mpio, arg_max(poblacion, ano * 100 + mes) FILTER (WHERE poblacion IS NOT NULL)::BIGINT AS latest_population,
       sum(casos_total)::BIGINT AS total_cases
FROM ({PANEL_INCIDENCE}) GROUP BY cod_mpio
"""

# Rows and label prevalence per unit and split of the feature matrix.
SPLIT_SUMMARY = f"""
SELECT cod_mpio, split, count(*)::BIGINT AS n, count(*) FILTER (WHERE exceso = 1)::BIGINT AS n_positive,
       count(*) FILTER (WHERE exceso = 1) / count(*) AS prevalence
FROM ({FEATURE_MATRIX}) GROUP BY 1, 2
"""

# Expanding time-ordered folds over each unit's training rows.
TIME_SERIES_FOLDS = f"""
WITH t AS (SELECT cod_mpio, ano, mes, row_number() OVER (PARTITION BY cod_mpio ORDER BY ano, mes) - 1 AS pos,
                  count(*) OVER (PARTITION BY cod_mpio) AS n
           FROM ({FEATURE_MATRIX}) WHERE split = 'train'),
f AS (SELECT t.*, fold, n // 6 AS w FROM t, range(0, 5) r(fold))
SELECT cod_mpio, fold::INTEGER AS fold, ano, mes,
       CASE WHEN pos < n - (5 - fold) * w THEN 'train' ELSE 'valid' END AS role
FROM f WHERE w > 0 AND pos < n - (4 - fold) * w
"""

# Per-unit z-scores of every feature from the training rows' mean and population sd.
STANDARDIZED_FEATURES = f"""
WITH l AS (UNPIVOT ({FEATURE_MATRIX}) ON {", ".join(FEATURES)} INTO NAME feature VALUE x),
s AS (SELECT cod_mpio, feature, avg(x) AS m, CASE WHEN stddev_pop(x) = 0 OR stddev_pop(x) IS NULL THEN 1.0
                                                   ELSE stddev_pop(x) END AS sd
      FROM l WHERE split = 'train' GROUP BY 1, 2)
SELECT l.cod_mpio, l.ano, l.mes, l.feature, (l.x - s.m) / s.sd AS z
FROM l LEFT JOIN s ON s.cod_mpio = l.cod_mpio AND s.feature = l.feature
"""

# The typed case table as landed.
CLEAN_CASE_TABLE = f"""
SELECT notice_id, consecutive, cod_eve, src_year, src_row, unit_code, region_name, unit_name, case_date,
       case_year, case_month, notified_at, age_years, sex, severe FROM ({CLEAN_CASES})
"""


# ---------------------------------------------------------------- quality and cohort statements

NOTICE_COLUMNS = [
    ("notice_id", "bigint"), ("source_file", "string"), ("src_row", "bigint"), ("consecutive", "string"),
    ("cod_eve", "int"), ("ano", "int"), ("semana", "int"), ("edad", "double"), ("uni_med", "int"),
    ("sexo", "string"), ("cod_dpto_o", "string"), ("cod_mun_o", "string"), ("cod_dpto_r", "string"),
    ("cod_mun_r", "string"), ("cod_dpto_n", "string"), ("cod_mun_n", "string"),
    ("departamento_ocurrencia", "string"), ("municipio_ocurrencia", "string"),
    ("departamento_residencia", "string"), ("municipio_residencia", "string"),
    ("departamento_notificacion", "string"), ("municipio_notificacion", "string"), ("ini_sin", "string"),
    ("fec_not", "string"), ("fec_hos", "string"), ("fec_def", "string"), ("fecha_nto", "string"),
    ("area", "int"), ("tip_cas", "int"), ("pac_hos", "int"), ("con_fin", "int"), ("tip_ss", "string"),
    ("per_etn", "string"), ("estado_final_de_caso", "string"), ("nom_est_f_caso", "string"),
    ("received_at", "timestamp_ntz"),
]


def _missing(column: str, kind: str) -> str:
    return f"({column} IS NULL OR isnan({column}))" if kind == "double" else f"{column} IS NULL"


# Null count and percentage of every raw form column with any nulls.
NULL_PROFILE = f"""
SELECT * FROM ({"\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {_missing(c, t)})::BIGINT AS n_null, "
    f"count(*) FILTER (WHERE {_missing(c, t)}) * 100.0 / count(*) AS pct FROM notices" for c, t in NOTICE_COLUMNS)})
WHERE pct > 0
"""

# Null percentage per reported year of the columns over 1% null overall.
NULL_PROFILE_BY_YEAR = f"""
WITH overall AS (SELECT "column" FROM ({NULL_PROFILE}) WHERE n_null / n_rows > 0.01),
per AS ({"\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", ano, count(*) FILTER (WHERE {_missing(c, t)}) * 100.0 / count(*) AS pct "
    f"FROM notices GROUP BY ano" for c, t in NOTICE_COLUMNS)})
SELECT per."column", per.ano, per.pct FROM per JOIN overall USING ("column")
"""

_COMMON_YEARS = f"""
SELECT ano FROM ({CLEAN_CASES}) WHERE cod_eve = 210 INTERSECT SELECT ano FROM ({CLEAN_CASES}) WHERE cod_eve = 220
"""


def _top_cohort_regions(cohort: int, k: int = 15) -> str:
    return f"""
SELECT region FROM (SELECT occurrence_region AS region, count(*) AS n FROM ({CLEAN_CASES})
                    WHERE cod_eve = {cohort} AND occurrence_region IS NOT NULL GROUP BY 1)
QUALIFY row_number() OVER (ORDER BY n DESC, region) <= {k}
"""


# Severe share by year, and by region and year for the regular cohort's leading regions.
SEVERITY_SHARE = f"""
WITH c AS (SELECT * FROM ({CLEAN_CASES}) WHERE ano IN ({_COMMON_YEARS})),
y AS (SELECT NULL::VARCHAR AS region, ano, count(*) FILTER (WHERE cod_eve = 220)::BIGINT AS severe,
             count(*)::BIGINT AS total FROM c GROUP BY ano),
cells AS (SELECT occurrence_region AS region, ano, count(*) FILTER (WHERE cod_eve = 220) AS severe, count(*) AS total
          FROM c WHERE occurrence_region IS NOT NULL GROUP BY 1, 2),
g AS (SELECT t.region, yy.ano FROM ({_top_cohort_regions(210)}) t CROSS JOIN (SELECT DISTINCT ano FROM c) yy)
SELECT region, ano, severe, total, round_even(severe * 100.0 / total, 2) AS share FROM y
UNION ALL
SELECT g.region, g.ano, coalesce(cells.severe, 0)::BIGINT, coalesce(cells.total, 0)::BIGINT,
       coalesce(cells.severe * 100.0 / nullif(cells.total, 0), 0.0)
FROM g LEFT JOIN cells ON cells.region = g.region AND cells.ano = g.ano
"""

# Regular and severe counts per reported year, gaps as zero.
COHORT_ALIGNMENT = f"""
SELECT CAST(ano AS VARCHAR) AS value, count(*) FILTER (WHERE cod_eve = 210)::BIGINT AS regular,
       count(*) FILTER (WHERE cod_eve = 220)::BIGINT AS severe
FROM ({CLEAN_CASES}) WHERE ano IS NOT NULL GROUP BY ano
"""

# Years in both cohorts, and regions in either cohort's top 15.
COHORT_KEY_SETS = f"""
SELECT 'common_year' AS kind, CAST(ano AS VARCHAR) AS value FROM ({_COMMON_YEARS})
UNION ALL
SELECT 'top_region' AS kind, region AS value FROM ({_top_cohort_regions(210)} UNION {_top_cohort_regions(220)})
"""

# The regions with the highest mean yearly rate and their yearly series.
TOP_REGIONS_BY_MEAN_RATE = f"""
WITH r AS (SELECT * FROM ({REGIONAL_INCIDENCE}) WHERE rate IS NOT NULL),
m AS (SELECT region, avg(rate) AS mean_rate FROM r GROUP BY region),
t AS (SELECT row_number() OVER (ORDER BY mean_rate DESC, region)::INTEGER AS rank, region, mean_rate FROM m
      QUALIFY rank <= 5)
SELECT t.rank, t.region, t.mean_rate, r.ano, r.rate FROM t JOIN r USING (region)
"""

# Equal-width histogram of ages clipped to 0-100 between the observed extremes.
AGE_HISTOGRAM = f"""
WITH v AS (SELECT least(greatest(age_years, 0), 100) AS x FROM ({CLEAN_CASES})
           WHERE age_years IS NOT NULL AND NOT isnan(age_years)),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 50.0 AS w FROM v),
b AS (SELECT CASE WHEN s.w > 0 THEN least(floor((v.x - s.lo) / s.w)::INTEGER + 1, 50) ELSE 1 END AS bin, count(*) AS n
      FROM v, s GROUP BY 1),
g AS (SELECT t::INTEGER AS bin FROM range(1, 51) r(t))
SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lower, CASE WHEN g.bin = 50 THEN s.hi ELSE s.lo + g.bin * s.w END AS upper,
       coalesce(b.n, 0)::BIGINT AS n, coalesce(b.n, 0) / (s.n * s.w) AS density
FROM g CROSS JOIN s LEFT JOIN b USING (bin)
"""

# Quartiles, whiskers and outlier counts of age per cohort and year.
AGE_BOX_STATS = f"""
WITH a AS (SELECT cod_eve, ano, age_years AS x FROM ({CLEAN_CASES}) WHERE age_years IS NOT NULL AND NOT isnan(age_years)),
q AS (SELECT cod_eve, ano, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM a GROUP BY 1, 2)
SELECT q.cod_eve, q.ano, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM q JOIN a USING (cod_eve, ano) GROUP BY q.cod_eve, q.ano, q1, median, q3
"""

# Per-class report of the 'lag1' stand-in scorer over all units.
CLASSIFICATION_REPORT = f"""
WITH c AS (SELECT sum(tp) AS tp, sum(fp) AS fp, sum(tn) AS tn, sum(fn) AS fn
           FROM ({CONFUSION_BY_UNIT_MODEL}) WHERE model = 'lag1'),
k AS (SELECT '1' AS label, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
             coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1, (tp + fn)::BIGINT AS support FROM c
      UNION ALL
      SELECT '0', coalesce(tn / nullif(tn + fn, 0), 0.0), coalesce(tn / nullif(tn + fp, 0), 0.0),
             coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0.0), (tn + fp)::BIGINT FROM c)
SELECT * FROM k
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM k
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
                 coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
                 coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), sum(support)::BIGINT FROM k
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0.0),
                 (tp + fp + tn + fn)::BIGINT FROM c
"""


# ---------------------------------------------------------------- rule sweep, focus units, exports

SWEEP_RULES = [(p, f) for p in (75, 90) for f in (0, 1, 2, 3)]


def _ruled_panel(rules=tuple(SWEEP_RULES)) -> str:
    """The case panel labelled under each rule, with last month's cases."""
    lagged = f"SELECT *, lag(casos_total, 1) OVER (PARTITION BY cod_mpio ORDER BY ano, mes) AS casos_total_lag1 FROM ({CASE_PANEL})"
    return "\nUNION ALL\n".join(
        f"SELECT {p} AS percentile, {f} AS floor, * FROM ({excess_label(lagged, p, f)}) WHERE exceso IS NOT NULL"
        for p, f in rules)


_DEGENERATE = f"""
SELECT percentile, floor, cod_mpio, count(*) FILTER (WHERE ano < 2020)::BIGINT AS n_train,
       count(*) FILTER (WHERE ano >= 2020)::BIGINT AS n_test,
       avg(exceso) FILTER (WHERE ano < 2020) AS prev_train, avg(exceso) FILTER (WHERE ano >= 2020) AS prev_test,
       (count(*) FILTER (WHERE ano < 2020) < 10 OR count(*) FILTER (WHERE ano >= 2020) < 5
        OR count(DISTINCT exceso) FILTER (WHERE ano < 2020) < 2
        OR count(DISTINCT exceso) FILTER (WHERE ano >= 2020) < 2) AS degenerate
FROM ({_ruled_panel()}) GROUP BY 1, 2, 3
"""

# Label rules and units whose splits cannot support an evaluation.
DEGENERATE_SPLITS = f"""
SELECT percentile::INTEGER AS percentil, floor::INTEGER AS piso, cod_mpio, n_train, n_test, prev_train, prev_test,
       degenerate AS degenerado FROM ({_DEGENERATE})
"""

# Persistence-baseline F1 under each label rule, over non-degenerate rule-unit splits.
SENSITIVITY_SUMMARY = f"""
WITH t AS (SELECT percentile, floor, cod_mpio, exceso AS y, coalesce((casos_total_lag1 > 2)::INTEGER, 0) AS pred
           FROM ({_ruled_panel()}) WHERE ano >= 2020),
f AS (SELECT percentile, floor, cod_mpio,
             coalesce(2 * count(*) FILTER (WHERE y = 1 AND pred = 1)
                      / nullif(2 * count(*) FILTER (WHERE y = 1 AND pred = 1) + count(*) FILTER (WHERE y = 0 AND pred = 1)
                               + count(*) FILTER (WHERE y = 1 AND pred = 0), 0), 0.0) AS f1
      FROM t GROUP BY 1, 2, 3),
ok AS (SELECT percentile, floor, cod_mpio FROM ({_DEGENERATE}) WHERE NOT degenerate),
r AS (SELECT f.* FROM f JOIN ok USING (percentile, floor, cod_mpio))
SELECT cod_mpio,
       max(f1) FILTER (WHERE percentile = 75 AND floor = 0) AS f1_p75_f0,
       max(f1) FILTER (WHERE percentile = 75 AND floor = 1) AS f1_p75_f1,
       max(f1) FILTER (WHERE percentile = 75 AND floor = 2) AS f1_p75_f2,
       max(f1) FILTER (WHERE percentile = 75 AND floor = 3) AS f1_p75_f3,
       max(f1) FILTER (WHERE percentile = 90 AND floor = 2) AS f1_p90_f2,
       max(f1) FILTER (WHERE percentile = 75) - min(f1) FILTER (WHERE percentile = 75) AS f1_range_p75
FROM r GROUP BY cod_mpio
"""

# Units ranked by cases per 100,000 person-years over the study years.
FOCUS_UNIT_RANKING = f"""
WITH y AS (SELECT cod_mpio, ano, sum(casos_total) AS cases FROM ({CASE_PANEL}) GROUP BY 1, 2),
u AS (SELECT y.cod_mpio, sum(y.cases)::BIGINT AS cases, sum(p.poblacion) AS person_years, count(p.poblacion) AS n_pop
      FROM y LEFT JOIN ({POPULATION_LONG}) p ON p.cod_mpio = y.cod_mpio AND p.ano = y.ano GROUP BY 1),
i AS (SELECT cod_mpio, cases, CASE WHEN n_pop > 0 AND person_years > 0 THEN cases / person_years * 100000 END AS incidence
      FROM u)
SELECT row_number() OVER (ORDER BY incidence DESC, cod_mpio)::INTEGER AS rank, cod_mpio, cases, incidence
FROM i WHERE incidence IS NOT NULL QUALIFY rank <= 10
"""

# Panel rows per region key, how many received climate, and whether the key exists in the climate table.
CLIMATE_JOIN_COVERAGE = f"""
SELECT dpto_clima, count(*)::BIGINT AS n_rows, count(temperatura_c)::BIGINT AS n_matched,
       dpto_clima IN (SELECT dpto_clima FROM ({CLIMATE_BY_REGION})) AS matched_any
FROM ({PANEL_CLIMATE}) GROUP BY dpto_clima
"""

# Rows left after each cleaning step and the panel total.
RECONCILE_CASE_COUNTS = f"""
WITH s AS (
  SELECT 1 AS step_no, 'read' AS step, (SELECT count(*) FROM notices) AS rows
  UNION ALL SELECT 2, 'unit_filter', (SELECT count(*) FROM notices)
  UNION ALL SELECT 3, 'dated', (SELECT count(*) FROM ({CLEAN_CASES}))
  UNION ALL SELECT 4, 'year_filter', (SELECT count(*) FROM ({CLEAN_CASES}) WHERE case_year BETWEEN 2007 AND 2024)
  UNION ALL SELECT 5, 'deduplicated', (SELECT count(*) FROM ({FOCUS_DEDUPED}))
  UNION ALL SELECT 6, 'panel_total', (SELECT sum(casos_total) FROM ({dense_panel(monthly_counts(FOCUS_DEDUPED))})))
SELECT step_no::INTEGER AS step_no, step, rows::BIGINT AS rows,
       coalesce(lag(rows) OVER (ORDER BY step_no) - rows, 0)::BIGINT AS lost
FROM s
"""

# One row per unit with one column per study year, names from its latest year.
POPULATION_WIDE_EXPORT = f"""
WITH p AS ({POPULATION_LONG}),
n AS (SELECT cod_mpio, arg_max_null(cod_dpto, ano) AS dp, arg_max_null(departamento, ano) AS dpnom,
             arg_max_null(municipio, ano) AS nom_mpio FROM p GROUP BY cod_mpio)
SELECT n.dp, n.dpnom, n.cod_mpio, n.nom_mpio,
       {", ".join(f"max(p.poblacion) FILTER (WHERE p.ano = {y})::BIGINT AS pob_{y}" for y in range(2007, 2025))}
FROM n JOIN p USING (cod_mpio) GROUP BY n.dp, n.dpnom, n.cod_mpio, n.nom_mpio
"""


# ---------------------------------------------------------------- case histories and early warning

CASE_HISTORIES = f"""
SELECT consecutive, count(*)::BIGINT AS n_forms, min(received_at) AS first_received, max(received_at) AS last_received,
       bool_or(cod_eve = 220) AS severe,
       coalesce(min(CASE WHEN cod_eve = 210 THEN place END) < max(CASE WHEN cod_eve = 220 THEN place END), FALSE) AS turned_severe,
       arg_max(estado_final_de_caso, place) FILTER (estado_final_de_caso IS NOT NULL) AS estado,
       arg_max(con_fin, place) FILTER (con_fin IN (1, 2)) AS con_fin,
       count(DISTINCT {pad('cod_mun_n', 5)})::BIGINT AS n_units
FROM (SELECT *, row_number() OVER (ORDER BY received_at, notice_id) AS place FROM notices)
WHERE consecutive IS NOT NULL GROUP BY consecutive
"""

UNIT_YEAR_MATRIX = "SELECT cod_mpio, " + ", ".join(
    f"sum(casos_total) FILTER (ano = {y})::BIGINT AS casos_{y}" for y in range(2007, 2025)) + f" FROM ({CASE_PANEL}) GROUP BY cod_mpio"

UNIT_LEAD_LAG = f"""
WITH p AS (SELECT cod_mpio, ano * 12 + mes AS m, casos_total AS n FROM ({CASE_PANEL})),
pairs AS (
  SELECT x.cod_mpio AS leader, y.cod_mpio AS follower, k::INTEGER AS lag, x.n AS a, y.n AS b
  FROM range(1, 4) t(k), p x JOIN p y
    ON left(x.cod_mpio, 2) = left(y.cod_mpio, 2) AND x.cod_mpio != y.cod_mpio
  WHERE y.m = x.m + k),
ranked AS (
  SELECT leader, follower, lag,
         rank() OVER (PARTITION BY leader, follower, lag ORDER BY a) + (count(*) OVER (PARTITION BY leader, follower, lag, a) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY leader, follower, lag ORDER BY b) + (count(*) OVER (PARTITION BY leader, follower, lag, b) - 1) / 2.0 AS rb
  FROM pairs)
SELECT leader, follower, lag, count(*)::BIGINT AS n,
       CASE WHEN min(ra) < max(ra) AND min(rb) < max(rb) THEN corr(ra, rb) END AS rho
FROM ranked GROUP BY ALL
"""


def outbreaks_seen_in_time(wait: int = 1, percentile: float = 75, floor: float = 2) -> str:
    """Every unit-month as known when it closed, from the forms received by then."""
    return f"""
WITH forms AS (SELECT * FROM ({CLEAN_CASES})),
now AS ({excess_label(CASE_PANEL, percentile, floor)}),
cal AS (SELECT y::INTEGER AS closed, m::INTEGER AS mes,
               make_timestamp(y::BIGINT, m::BIGINT, 1, 0, 0, 0) + INTERVAL {wait + 1} MONTH AS closing
        FROM range(2007, 2025) t(y), range(1, 13) s(m)),
stored AS (
  SELECT closed, mes, unit_code, case_year, case_month, consecutive FROM forms JOIN cal ON received_at < closing
  QUALIFY row_number() OVER (PARTITION BY closed, mes, consecutive
    ORDER BY CASE cod_eve WHEN 210 THEN 0 WHEN 220 THEN 1 ELSE 2 END, src_year, src_row, notice_id) = 1),
known AS (SELECT unit_code AS cod_mpio, closed, mes, case_year AS ano, count(consecutive) AS n
          FROM stored WHERE case_month = mes GROUP BY ALL),
filled AS (SELECT g.cod_mpio, g.mes, g.ano AS closed, e.ano, coalesce(k.n, 0) AS n
           FROM now g JOIN (SELECT DISTINCT closed AS ano FROM cal) e ON e.ano <= g.ano
           LEFT JOIN known k ON k.cod_mpio = g.cod_mpio AND k.mes = g.mes AND k.closed = g.ano AND k.ano = e.ano),
back AS (SELECT cod_mpio, mes, closed AS ano, sum(n) FILTER (ano = closed)::BIGINT AS casos_then,
                CASE WHEN count(*) FILTER (ano < closed) >= 2
                     THEN greatest(quantile_cont(n, {percentile / 100}) FILTER (ano < closed), {float(floor)}) END AS umbral_then
         FROM filled GROUP BY ALL)
SELECT cod_mpio, ano, mes, casos_then, umbral_then, (casos_then > umbral_then)::INTEGER AS exceso_then,
       casos_total AS casos_now, umbral_exceso AS umbral_now, exceso AS exceso_now
FROM now JOIN back USING (cod_mpio, ano, mes)
"""
