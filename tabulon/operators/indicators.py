"""Care events and market indicators from the merged text rows of health-plan datasets.

Inputs have text columns under upper-case names, cells trimmed and blank ones null,
`source_file`, and `content`, which is equal for rows whose filled cells are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ["ID_EVENTO_ATENCAO_SAUDE", "VL_TOTAL_PAGO"]
OPTIONAL_EVENT_COLUMNS = [
    "ANO_MES_EVENTO", "CD_REGISTRO_OPERADORA", "UF_PRESTADOR", "CD_MUNICIPIO_PRESTADOR", "FAIXA_ETARIA", "SEXO",
    "CARATER_ATENDIMENTO", "TEMPO_DE_PERMANENCIA", "VL_TOTAL_INFORMADO",
]
PRICE_COLUMNS = ["DT_INICIO_APLICACAO", "PERCENTUAL", "QT_BENEFICIARIOS"]


def _like(value: Column | str, pattern: str) -> Column:
    return F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit("")).rlike(rf"^(?:{pattern})\z")


def number(value: str) -> Column:
    """A number with `.` or `,` as decimal mark; null for anything else."""
    return F.when(_like(value, r"-?[0-9]+([.,][0-9]+)?"), F.replace(F.col(value), F.lit(","), F.lit(".")).try_cast("decimal(38,6)"))


def first_reason(**checks: Column) -> Column:
    """The name of the first check that holds, with spaces for underscores."""
    return F.coalesce(*[F.when(bad, F.lit(name.replace("_", " "))) for name, bad in checks.items()])


#: Amounts of money, and months as yyyymm.
AMOUNT, MONTH = r"-?[0-9]+([.,][0-9]{1,2})?", r"[0-9]{4}(0[1-9]|1[0-2])"


def cents(value: str) -> Column:
    """An amount in cents; null for anything else."""
    return F.when(_like(value, AMOUNT), (number(value) * 100).cast("long"))


def first_day(month: str) -> Column:
    """The first day of a valid month."""
    return F.to_date(F.concat(F.substring(month, 1, 4), F.lit("-"), F.substring(month, 5, 2), F.lit("-01")))


def treat_events(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, rejected) of care event rows, which also have a column `setting`.

    A row is rejected, with a reason, if it has no event id, no valid month, or an
    amount or stay that is no number.  Events equal in every column become one, with
    the smallest source file and the number of rows (n_rows) behind it, so all rows
    are accounted for.
    """
    filled = lambda c: F.col(c).isNotNull()
    reason = first_reason(
        no_event_id=F.col("ID_EVENTO_ATENCAO_SAUDE").isNull(),
        invalid_month=~_like("ANO_MES_EVENTO", MONTH),
        invalid_stay=filled("TEMPO_DE_PERMANENCIA") & ~_like("TEMPO_DE_PERMANENCIA", "[0-9]+"),
        invalid_informed_amount=filled("VL_TOTAL_INFORMADO") & ~_like("VL_TOTAL_INFORMADO", AMOUNT),
        invalid_paid_amount=filled("VL_TOTAL_PAGO") & ~_like("VL_TOTAL_PAGO", AMOUNT),
    )
    judged = rows.withColumn("reason", reason)
    events = judged.filter("reason IS NULL").select(
        "setting",
        F.col("ID_EVENTO_ATENCAO_SAUDE").alias("event_id"),
        first_day("ANO_MES_EVENTO").alias("month"),
        F.col("CD_REGISTRO_OPERADORA").alias("operator"),
        F.col("UF_PRESTADOR").alias("state"),
        F.col("CD_MUNICIPIO_PRESTADOR").alias("municipality"),
        F.col("FAIXA_ETARIA").alias("age_band"),
        F.col("SEXO").alias("sex"),
        F.col("CARATER_ATENDIMENTO").alias("care_type"),
        F.col("TEMPO_DE_PERMANENCIA").try_cast("int").alias("stay_days"),
        cents("VL_TOTAL_INFORMADO").alias("informed_cents"),
        cents("VL_TOTAL_PAGO").alias("paid_cents"),
        "source_file",
    )
    same = [c for c in events.columns if c != "source_file"]
    once = events.groupBy(*same).agg(F.min("source_file").alias("source_file"), F.count("*").alias("n_rows"))
    return once, judged.filter("reason IS NOT NULL")


def _since_last_month(value: str, keys: list[str]) -> Column:
    """The value of the calendar month before, null if that month has no row."""
    order = Window.partitionBy(*keys).orderBy("month")
    return F.when(F.add_months(F.lag("month").over(order), 1) == F.col("month"), F.lag(value).over(order))


def cost_trend(events: DataFrame) -> DataFrame:
    """Events, amount paid, exact median and relative change to the month before, per setting, state and month."""
    keys = ["setting", "state"]
    months = events.groupBy(*keys, "month").agg(
        F.count("*").alias("n_events"), F.sum("paid_cents").alias("paid_cents"), F.median("paid_cents").alias("median_paid_cents")
    )
    change = F.try_divide(F.col("paid_cents").cast("double"), _since_last_month("paid_cents", keys)) - 1
    return months.withColumn("paid_change", change)


def municipality_coverage(events: DataFrame) -> DataFrame:
    """Where each operator's members receive care: months, longest interruption, share of events, and whether it has ended."""
    own, place = ["operator", "municipality"], Window.partitionBy("municipality")
    months = events.dropna(subset=own).groupBy(*own, "month").agg(F.count("*").alias("n"))
    number_of = F.year("month") * 12 + F.month("month")
    gap = number_of - F.lag(number_of).over(Window.partitionBy(*own).orderBy("month")) - 1
    pairs = months.withColumn("gap", gap).groupBy(*own).agg(
        F.sum("n").alias("n_events"), F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap")
    )
    return pairs.withColumns({"share": F.col("n_events") / F.sum("n_events").over(place), "ended": F.max("last_month").over(place) > F.col("last_month")})


def hospital_network(rows: DataFrame) -> DataFrame:
    """Size of the contracted network per state and provider type, and the largest part that one operator contracts."""
    keys = ["state", "provider_type"]
    named = rows.filter("CD_CNES IS NOT NULL").withColumnsRenamed({"SG_UF": "state", "TP_PRESTADOR": "provider_type"})
    plan = F.when(F.col("CD_OPERADORA").isNotNull() & F.col("CD_PLANO").isNotNull(), F.struct("CD_OPERADORA", "CD_PLANO"))
    sizes = named.groupBy(*keys).agg(
        F.count_distinct("CD_CNES").alias("n_hospitals"),
        F.count_distinct(F.when(F.col("LG_URGENCIA") == "S", F.col("CD_CNES"))).alias("n_emergency"),
        F.count_distinct("CD_OPERADORA").alias("n_operators"),
        F.count_distinct(plan).alias("n_plans"),
    )
    contracted = named.filter("CD_OPERADORA IS NOT NULL").groupBy(*keys, "CD_OPERADORA").agg(F.count_distinct("CD_CNES").alias("n"))
    largest = contracted.groupBy(*keys).agg(F.max("n").alias("largest"))
    on = sizes.state.eqNullSafe(largest.state) & sizes.provider_type.eqNullSafe(largest.provider_type)
    return sizes.join(largest, on, "left").select(*[sizes[c] for c in sizes.columns], (largest.largest / sizes.n_hospitals).alias("top_share"))


def price_notices(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(notices, rejected) of price adjustment rows; repeated notices count once.

    A row is rejected, with a reason, without a valid day, percentage and number of people.
    """
    parts = [F.substring("DT_INICIO_APLICACAO", at, size) for at, size in ((7, 4), (4, 2), (1, 2))]
    day = F.when(_like("DT_INICIO_APLICACAO", "[0-9]{2}/[0-9]{2}/[0-9]{4}"), F.concat_ws("-", *parts).try_cast("date"))
    typed = rows.withColumns({"day": day, "percent": number("PERCENTUAL"), "people": F.when(_like("QT_BENEFICIARIOS", "[0-9]+"), F.col("QT_BENEFICIARIOS").try_cast("long"))})
    judged = typed.withColumn("reason", first_reason(invalid_date=F.col("day").isNull(), invalid_percentage=F.col("percent").isNull(), invalid_number_of_people=F.col("people").isNull()))
    return judged.filter("reason IS NULL").dropDuplicates(["content"]), judged.filter("reason IS NOT NULL")


def price_adjustments(notices: DataFrame) -> DataFrame:
    """Notices, people affected and their mean price adjustment per year, contract type and state."""
    keys = [F.year("day").alias("year"), F.col("TIPO_CONTRATACAO").alias("contract_type"), F.col("SG_UF").alias("state")]
    weighted = F.sum(F.col("percent").cast("decimal(20,6)") * F.col("people").cast("decimal(18,0)")).cast("double")
    return notices.groupBy(*keys).agg(F.count("*").alias("n_notices"), F.sum("people").alias("beneficiaries"), F.try_divide(weighted, F.sum("people").cast("double")).alias("mean_percent"))


def _of_latest_month(rows: DataFrame, **sums: Column) -> DataFrame:
    """Aggregates over each operator's rows of its latest COMPETENCIA; repeated rows count once."""
    months = rows.dropDuplicates(["content"]).withColumn("operator", F.col("REGISTRO_ANS")).groupBy("operator", "COMPETENCIA").agg(*[c.alias(n) for n, c in sums.items()])
    return months.groupBy("operator").agg(F.max(F.struct("COMPETENCIA", *sums)).alias("latest")).select("operator", *[f"latest.{n}" for n in sums])


def operator_scorecard(complaints: DataFrame, resolution: DataFrame, network: DataFrame, events: DataFrame) -> DataFrame:
    """One row per health-plan operator found in any source; what a source lacks is null."""
    names = complaints.select("REGISTRO_ANS", "RAZAO_SOCIAL").union(resolution.select("REGISTRO_ANS", "RAZAO_SOCIAL"))
    found = [
        names.groupBy(F.col("REGISTRO_ANS").alias("operator")).agg(F.min("RAZAO_SOCIAL").alias("name")),
        _of_latest_month(complaints, beneficiaries=F.sum(number("QTD_BENEFICIARIOS")).cast("long"), complaints=F.sum(number("QTD_RECLAMACOES")).cast("long")),
        _of_latest_month(resolution, resolution_rate=F.avg(number("TAXA_RESOLUTIVIDADE").cast("double"))),
        network.groupBy(F.col("CD_OPERADORA").alias("operator")).agg(F.count_distinct("CD_CNES").alias("n_hospitals")),
        events.groupBy("operator").agg(F.sum("paid_cents").alias("paid_cents")),
    ]
    columns = ["name", "beneficiaries", "complaints", "resolution_rate", "n_hospitals", "paid_cents"]
    whole = found[0]
    for frame in found[1:]:
        whole = whole.unionByName(frame, allowMissingColumns=True)
    # Each column comes from one source alone, so its largest value is that source's.
    joined = whole.filter("operator IS NOT NULL").groupBy("operator").agg(*[F.max(c).alias(c) for c in columns])
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b))
    return joined.select(
        "operator", "name", "beneficiaries", "complaints", "resolution_rate", "n_hospitals",
        ratio("beneficiaries", "n_hospitals").alias("beneficiaries_per_hospital"), "paid_cents", ratio("paid_cents", "beneficiaries").alias("paid_cents_per_beneficiary"),
    )


def event_billing(events: DataFrame, items: DataFrame) -> DataFrame:
    """Informed total of each event beside the sum of its items, for events and items found on either side.

    Repeated items all count; an item without an amount adds nothing, one without an event id is left out.
    """
    null = lambda: F.lit(None).cast("long")
    totals = events.select("setting", "event_id", F.lit(1).alias("is_event"), "informed_cents", null().alias("item_cents"))
    parts = items.filter("ID_EVENTO_ATENCAO_SAUDE IS NOT NULL").select(
        "setting", F.col("ID_EVENTO_ATENCAO_SAUDE").alias("event_id"), F.lit(0).alias("is_event"), null().alias("informed_cents"), F.coalesce(cents("VL_ITEM_EVENTO_INFORMADO"), F.lit(0)).alias("item_cents")
    )
    both = totals.unionByName(parts).groupBy("setting", "event_id").agg(
        F.sum("informed_cents").alias("informed_cents"), F.count("item_cents").alias("n_items"), F.sum("item_cents").alias("items_cents"), F.max("is_event").alias("is_event")
    )
    equal = F.col("informed_cents").eqNullSafe(F.col("items_cents"))
    result = F.when(F.col("n_items") == 0, "no_items").when(F.col("is_event") == 0, "no_event").when(equal, "equal").otherwise("differs")
    return both.withColumn("result", result).drop("is_event")


def procedure_spending(items: DataFrame, terms: DataFrame, tables: DataFrame) -> DataFrame:
    """Items and amount paid per procedure code, ranked by the amount, with the code's latest official name.

    `tables` names the terminology of each reference table, whose terms are in the file
    TUSS_<name>.csv.  Rows without two codes of digits are left out.  The ranking sorts
    codes, not items, in one task: terminologies have some hundred thousand codes.
    """
    keys = ["reference_table", "procedure_code"]
    coded = items.filter(_like("CD_PROCEDIMENTO", "[0-9]+") & _like("CD_TABELA_REFERENCIA", "[0-9]+")).withColumnsRenamed({"CD_TABELA_REFERENCIA": keys[0], "CD_PROCEDIMENTO": keys[1]})
    paid = F.coalesce((number("VL_ITEM_PAGO_FORNECEDOR") * 100).cast("long"), F.lit(0))
    spent = coded.groupBy(*keys).agg(F.count("*").alias("n_items"), F.sum(paid).alias("paid_cents"))
    named = terms.join(tables.select(F.col("TABELA").alias(keys[0]), F.concat(F.lit("TUSS_"), "NOME", F.lit(".csv")).alias("file_name")).distinct(), "file_name")
    day = F.coalesce(F.col("DT_INICIO_VIGENCIA").try_cast("date"), F.try_to_date("DT_INICIO_VIGENCIA", "dd/MM/yyyy"), F.lit("0001-01-01").cast("date"))
    # The smallest pair of days back from a late date and name is the latest name, the first of equal ones.
    latest = F.min(F.when(F.col("TERMO").isNotNull(), F.struct((-F.unix_date(day)).alias("age"), "TERMO")))
    named = named.groupBy(keys[0], F.col("CODIGO_TERMO").alias(keys[1])).agg(latest["TERMO"].alias("term"))
    ranked = spent.withColumn("spending_rank", F.rank().over(Window.orderBy(F.desc("paid_cents"))).cast("long"))
    return ranked.join(named, keys, "left").select(*keys, "term", "n_items", "paid_cents", "spending_rank")


def beneficiary_history(versions: DataFrame) -> DataFrame:
    """Beneficiaries and complaints per operator, coverage and month, from rows of all downloads of a file.

    The latest download with rows of a month replaces all earlier ones for that month, so
    operators that a correction drops are gone.  Rows repeated within a download count once.
    """
    valid = versions.filter(_like("COMPETENCIA", MONTH)).withColumns({"month": first_day("COMPETENCIA"), "version": F.struct("fetched_at", "fetch_id")})
    latest = valid.groupBy("month").agg(F.max("version").alias("version"))
    rows = valid.join(latest, ["month", "version"]).filter("REGISTRO_ANS IS NOT NULL").dropDuplicates(["url", "fetch_id", "content"])
    count = lambda c: F.sum(F.when(_like(c, "[0-9]+"), F.col(c).try_cast("long")))
    keys = ["operator", "coverage"]
    months = rows.groupBy(F.col("REGISTRO_ANS").alias(keys[0]), F.col("COBERTURA").alias(keys[1]), "month").agg(
        count("QTD_BENEFICIARIOS").alias("beneficiaries"), count("QTD_RECLAMACOES").alias("complaints")
    )
    return months.withColumn("change", F.col("beneficiaries") - _since_last_month("beneficiaries", keys))
