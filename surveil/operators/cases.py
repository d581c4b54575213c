"""Case records: typing and normalising raw notification forms, and
keeping one record per case id.

``clean_case_records`` is a narrow (shuffle-free) projection of the raw forms,
so it scales with the scan.  ``dedupe_cases`` is one hash shuffle by case id
with map-side partial aggregation: a hot id (or the null-id group) is reduced
to one candidate per input partition before the shuffle, so no task ever
holds a whole large group.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveil.functions.dates import parse_date_text
from surveil.functions.measures import age_in_years
from surveil.functions.text import decode_codes, normalize_text, pad_code, trim_all

log = logging.getLogger(__name__)

REGULAR = 210
SEVERE = 220

# Columns of the typed case table that most reports use.
CLEAN_COLUMNS = [
    "notice_id", "consecutive", "cod_eve", "src_year", "src_row", "unit_code",
    "region_name", "unit_name", "case_date", "case_year", "case_month",
    "notified_at", "age_years", "sex", "severe",
]


def source_year(source_file: str | Column = "source_file") -> Column:
    """Year of a landed workbook named ``Datos_<year>_<cohort>.<ext>``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"(\d{4})_\d{3}", 1).try_cast("int")


def normalize_sex(c: str | Column) -> Column:
    """``M``/``1`` to ``M`` and ``F``/``2`` to ``F``; anything else null."""
    s = F.upper(trim_all(c))
    return F.when(s.isin("M", "1"), F.lit("M")).when(s.isin("F", "2"), F.lit("F"))


def typed_cases(notices: DataFrame) -> DataFrame:
    """All forms with parsed dates and normalised codes and names.

    Keeps every form, including those without a readable date; see
    ``clean_case_records`` and ``quarantined_forms`` for the split.
    """
    onset = parse_date_text("ini_sin")
    notified = parse_date_text("fec_not")
    df = notices.select(
        "notice_id", "consecutive", "cod_eve",
        source_year("source_file").alias("src_year"),
        "src_row", "source_file", "ano", "semana",
        pad_code("cod_mun_n", 5).alias("unit_code"),
        pad_code("cod_dpto_n", 2).alias("region_code"),
        normalize_text("departamento_notificacion").alias("region_name"),
        normalize_text("municipio_notificacion").alias("unit_name"),
        normalize_text("departamento_ocurrencia", accents=False).alias("occurrence_region"),
        pad_code("cod_mun_o", 5).alias("occurrence_unit"),
        onset.alias("onset_at"),
        notified.alias("notified_at"),
        parse_date_text("fec_hos").alias("admitted_at"),
        parse_date_text("fec_def").alias("died_at"),
        parse_date_text("fecha_nto").alias("born_at"),
        age_in_years("edad", "uni_med").alias("age_years"),
        normalize_sex("sexo").alias("sex"),
        F.when(F.col("cod_eve") == SEVERE, 1).otherwise(0).alias("severe"),
        "area", "tip_cas", "pac_hos", "con_fin", "tip_ss", "per_etn",
        "estado_final_de_caso", "received_at",
    )
    case_date = F.coalesce(F.col("onset_at"), F.col("notified_at"))
    return df.withColumns({
        "case_date": case_date,
        "case_year": F.year(case_date),
        "case_month": F.month(case_date),
    })


def clean_case_records(notices: DataFrame) -> DataFrame:
    """Typed case table: forms with a readable onset or notification date.

    ``case_date`` is the onset date, else the notification date.
    """
    return typed_cases(notices).filter(F.col("case_date").isNotNull())


def quarantined_forms(notices: DataFrame) -> DataFrame:
    """Forms with neither a readable onset nor notification date, with the reason."""
    reason = (
        F.when(F.col("ini_sin").isNull() & F.col("fec_not").isNull(), F.lit("no onset or notification date"))
        .otherwise(F.lit("unreadable onset and notification date"))
    )
    undated = parse_date_text("ini_sin").isNull() & parse_date_text("fec_not").isNull()
    return notices.filter(undated).select("notice_id", reason.alias("reason"), F.col("ini_sin").alias("ini_raw"),
                                          F.col("fec_not").alias("not_raw"))


def cohort_rank(cohort: str | Column = "cod_eve") -> Column:
    """Regular forms sort before severe ones when picking a case's first form."""
    c = F.col(cohort) if isinstance(cohort, str) else cohort
    return F.when(c == REGULAR, 0).when(c == SEVERE, 1).otherwise(2)


def dedupe_cases(cases: DataFrame, columns: Sequence[str] | None = None,
                 key: str = "consecutive") -> DataFrame:
    """One row per case id: the first form by cohort, file year, row, form id.

    All null ids form one group, so at most one null-id row survives.  The
    result does not depend on input order or partitioning.  ``columns``
    limits the carried payload (default: every column), which keeps the
    shuffle by id narrow.
    """
    payload = list(columns) if columns is not None else [c for c in cases.columns]
    if key not in payload:
        payload = [key] + payload
    return first_forms(cases, payload, key=key).select("first.*")


def first_forms(cases: DataFrame, payload: Sequence[str], kept: Column | None = None, extra: Sequence[Column] = (),
                key: str = "consecutive") -> DataFrame:
    """Per case id, its first form among those ``kept`` (default: all) as the
    struct ``first``, null if there is none, and ``extra`` aggregates."""
    form = F.struct(cohort_rank().alias("_rank"), F.col("src_year").alias("_year"), F.col("src_row").alias("_row"),
                    F.col("notice_id").alias("_id"), F.struct(*payload).alias("_payload"))
    first = F.min(form if kept is None else F.when(kept, form))
    return cases.groupBy(key).agg(first.alias("_first"), *extra).withColumn("first", F.col("_first._payload")).drop("_first", key)


# Case-id column names seen in yearly files, and stray columns some files carry.
CASE_ID_ALIASES = {"consecutive": ["CONSECUTIVE", "CONSECUTIVE2", "CONSECUTIVE_12"]}
STRAY_COLUMNS = ["Particion", "Partición", "Separación", "COD_EVE.1", "consecutive_origen"]


def harmonize_schema(df: DataFrame, aliases: dict[str, Sequence[str]] | None = None,
                     drop: Sequence[str] | None = None) -> DataFrame:
    """Rename alias columns to their canonical name and drop stray columns.

    An alias is renamed only when the canonical column is absent (the first
    alias present wins); otherwise it is dropped with the strays.  Only the
    schema is inspected, so this is a single projection.
    """
    aliases = CASE_ID_ALIASES if aliases is None else aliases
    drop = set(STRAY_COLUMNS if drop is None else drop)
    cols = df.columns
    out = []
    for canonical, names in aliases.items():
        if canonical in cols:
            continue
        for name in names:
            if name in cols:
                out.append(F.col(f"`{name}`").alias(canonical))
                break
    alias_names = {n for names in aliases.values() for n in names}
    for c in cols:
        if c in drop or c in alias_names:
            continue
        out.append(F.col(f"`{c}`"))
    return df.select(*out)


def stack_yearly_files(frames: Sequence[DataFrame], source_file: str = "source_file",
                       aliases: dict[str, Sequence[str]] | None = None,
                       drop: Sequence[str] | None = None) -> DataFrame:
    """Stack yearly case files whose columns drift into one schema.

    Each frame is harmonised, then all are unioned by name with absent
    columns as null.  ``src_year`` and the cohort ``cod_eve`` come from the
    file name ``..._<year>_<cohort>.<ext>``.  The union is a narrow plan (no
    shuffle): each file stays its own scan.
    """
    if not frames:
        raise ValueError("no case files to stack")
    parts = [harmonize_schema(f, aliases, drop) for f in frames]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cohort = F.regexp_extract(F.col(source_file), r"\d{4}_(\d{3})", 1).try_cast("int")
    return stacked.withColumns({"src_year": source_year(source_file), "cod_eve": cohort})


def compare_columns(a: DataFrame, b: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """Columns shared by both frames (in ``a``'s order), only in ``a``, only in ``b``."""
    sb = set(b.columns)
    sa = set(a.columns)
    return ([c for c in a.columns if c in sb], [c for c in a.columns if c not in sb],
            [c for c in b.columns if c not in sa])


def union_common_columns(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two extracts on the columns present in both, matched by name, and
    log the shared columns and those that only one has."""
    shared, only_a, only_b = compare_columns(a, b)
    log.info("shared columns: %s; only in the first: %s; only in the second: %s", shared, only_a, only_b)
    return a.select(*shared).unionByName(b.select(*shared))


def column_report(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per column name of either extract: which of them has it, and
    whether both do.  Names are compared exactly."""
    shared, only_a, only_b = compare_columns(a, b)
    rows = ([(c, True, True, True) for c in shared] + [(c, True, False, False) for c in only_a]
            + [(c, False, True, False) for c in only_b])
    return a.sparkSession.createDataFrame(rows, "column string, in_a boolean, in_b boolean, shared boolean")


# Labels of the codes on the case forms: the new column, the column it reads
# and the label of each code.
CODE_LABELS = {
    "area_nombre": ("area", {1: "Cabecera municipal", 2: "Centro poblado", 3: "Rural disperso"}),
    "sexo_label": ("sex", {"M": "Masculino", "F": "Femenino"}),
    "tipo_caso_nombre": ("tip_cas", {1: "Sospechoso", 2: "Probable", 3: "Conf. laboratorio", 4: "Conf. clínico",
                                     5: "Conf. nexo epidemiol."}),
    "hospitalizado": ("pac_hos", {1: "Sí", 2: "No", 3: "No sabe"}),
    "condicion_final": ("con_fin", {1: "Vivo", 2: "Muerto", 3: "No sabe", 9: "Sin dato"}),
    "regimen_ss": ("tip_ss", {"C": "Contributivo", "S": "Subsidiado", "P": "Excepción", "N": "No asegurado",
                              "E": "Especial", "I": "Indeterminado"}),
}


def label_codes(cases: DataFrame, codebooks: dict[str, tuple[str, dict]] | None = None) -> DataFrame:
    """Add a readable label for each coded column; a code that its codebook
    does not list gives null."""
    books = CODE_LABELS if codebooks is None else codebooks
    return cases.withColumns({name: decode_codes(column, book) for name, (column, book) in books.items()})
