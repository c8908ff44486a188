"""Jobs that turn the catalog's merged datasets into care events and indicators."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import names as N
from tabulon.operators import indicators as IN
from tabulon.operators import merge as MG
from tabulon.operators.fetch import fetch_files
from tabulon.plans import ingest as IG
from tabulon.plans.jobs_sources import _ws
from tabulon.plans.workspace import is_data_role, served_views
from tabulon.session import materialize
from tabulon.sources import fetchlog
from tabulon.sources import manifest as M
from tabulon.sources import readers as R
from tabulon.sources import sinks as S

COMPLAINTS, RESOLUTION, NETWORK, PRICES, TERMS = "IGR", "TR", "PPH", "RPC", "TUSS"
#: Datasets of care events and where their care takes place.
SETTINGS = {"PHR": "hospital", "PAR": "outpatient"}


def text_rows(merged: MG.MergeResult, files: DataFrame, required: list[str], optional: list[str] = []) -> DataFrame:
    """Text rows of the merged files that `files` lists and that have all `required` columns, whatever the case of their names.

    `files` has one row per file, with its file key and columns to add.  Beside these the
    result has `content` and the named columns in upper case, with cells trimmed, blank
    ones null and those that a file lacks null.  Rows are not shuffled to find their file.
    """
    frames = []
    for part in merged.parts:
        own = {c.upper(): F.nullif(N.strip_blanks(R.qcol(c)), F.lit("")) for c in part.columns}
        if set(required) <= own.keys():
            content = F.to_json(F.struct(*[own[c].alias(c) for c in sorted(own)]))
            cells = [own.get(c, F.lit(None).cast("string")).alias(c) for c in [*required, *optional]]
            frames.append(part.df.select(R.FILE_KEY, *cells, content.alias("content")))
    schema = ", ".join(f"{c} string" for c in [R.FILE_KEY, *required, *optional, "content"])
    rows = functools.reduce(DataFrame.unionByName, frames, files.sparkSession.createDataFrame([], schema))
    files = materialize(files.sparkSession, files, "row-files")
    return rows.join(F.broadcast(files) if files.count() <= MG.BROADCAST_FILES else files, R.FILE_KEY).drop(R.FILE_KEY)


def dataset_rows(ws, datasets: list[str], required: list[str], optional: list[str] = []) -> DataFrame:
    """Text rows of datasets as `text_rows` gives them, with their dataset, source_file and file_name."""
    merged = served_views(ws)[1]
    sources = ws.catalog.filter(is_data_role("role") & F.col("dataset").isin(datasets)).select(F.col("dataset").alias("run_key"), "url", "kind").distinct()
    files = IG.run_manifest(ws.staged, sources).select(F.col("run_key").alias("dataset"), "staged_path", "file_name").distinct()
    files = files.join(merged.read_files().select("staged_path", "source_file", F.col("file_key").alias(R.FILE_KEY)), "staged_path").drop("staged_path")
    return text_rows(merged, files, required, optional)


def in_setting(rows: DataFrame) -> DataFrame:
    """Adds where the care of each row's dataset takes place."""
    return rows.withColumn("setting", F.create_map(*[F.lit(x) for pair in SETTINGS.items() for x in pair])[F.col("dataset")])


def care_events(ws) -> DataFrame:
    """The treated events, written once as typed Parquet beside the rejected rows."""

    def build() -> str:
        rows = in_setting(dataset_rows(ws, list(SETTINGS), IN.EVENT_COLUMNS, IN.OPTIONAL_EVENT_COLUMNS).drop("content"))
        events, rejected = IN.treat_events(rows)
        folder = ws.output_dir("care-events")
        S.write_table(events, f"{folder}/treated", S.PARQUET)
        S.write_table(rejected, f"{folder}/rejected", S.PARQUET)
        return folder

    return S.read_output(ws.spark, ws._once("care_events", build) + "/treated").drop("n_rows")


def treated_care_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital and outpatient care events in one typed layout, repeated rows once."""
    return care_events(_ws(spark, tables_dir))


def care_cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and cost of care events per setting, state and month."""
    return IN.cost_trend(care_events(_ws(spark, tables_dir)))


def municipality_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities in which each operator's members receive care."""
    return IN.municipality_coverage(care_events(_ws(spark, tables_dir)))


def _network(ws) -> DataFrame:
    return dataset_rows(ws, [NETWORK], ["CD_OPERADORA", "CD_CNES"], ["CD_PLANO", "SG_UF", "TP_PRESTADOR", "LG_URGENCIA"])


def hospital_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and concentration of the contracted hospital network per state and provider type."""
    return IN.hospital_network(_network(_ws(spark, tables_dir)))


def price_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price adjustments per year, contract type and state; rejected notices are written with their reason."""
    ws = _ws(spark, tables_dir)
    rows = materialize(spark, dataset_rows(ws, [PRICES], IN.PRICE_COLUMNS, ["TIPO_CONTRATACAO", "SG_UF"]), "price-rows")
    notices, rejected = IN.price_notices(rows)
    S.write_table(rejected, ws.output_dir("prices") + "/rejected", S.PARQUET)
    return IN.price_adjustments(notices)


def operator_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints, resolution, hospitals and care spending of every operator."""
    ws = _ws(spark, tables_dir)
    complaints = dataset_rows(ws, [COMPLAINTS], ["REGISTRO_ANS", "COMPETENCIA"], ["RAZAO_SOCIAL", "QTD_BENEFICIARIOS", "QTD_RECLAMACOES"])
    resolution = dataset_rows(ws, [RESOLUTION], ["REGISTRO_ANS", "COMPETENCIA"], ["RAZAO_SOCIAL", "TAXA_RESOLUTIVIDADE"])
    return IN.operator_scorecard(complaints, resolution, _network(ws), care_events(ws))


def care_event_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the itemised procedures of each care event add up to its total."""
    ws = _ws(spark, tables_dir)
    items = in_setting(dataset_rows(ws, list(SETTINGS), ["ID_EVENTO_ATENCAO_SAUDE", "CD_PROCEDIMENTO"], ["VL_ITEM_EVENTO_INFORMADO"]))
    return IN.event_billing(care_events(ws), items)


def procedure_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedures, materials and medicines ranked by what was paid for them, with their official names."""
    ws = _ws(spark, tables_dir)
    items = dataset_rows(ws, list(SETTINGS), ["CD_PROCEDIMENTO"], ["CD_TABELA_REFERENCIA", "VL_ITEM_PAGO_FORNECEDOR"])
    terms = dataset_rows(ws, [TERMS], ["CODIGO_TERMO", "TERMO"], ["DT_INICIO_VIGENCIA"])
    return IN.procedure_spending(items, terms, dataset_rows(ws, [TERMS], ["TABELA", "NOME"]))


def file_versions(spark: SparkSession, urls: DataFrame, remote_files: DataFrame, staging_dir: str, required: list[str], optional: list[str] = []) -> DataFrame:
    """Text rows of every complete download of files that their publisher overwrites, with url, fetch_id and fetched_at.

    Each download is staged as a file of its own, under an address that names it.
    """
    own = F.concat("file_url", F.lit("?download="), "fetch_id")
    attempts = fetchlog.attempts(remote_files).filter(F.col("outcome") == fetchlog.GOOD).join(urls.select(F.col("url").alias("file_url")).distinct(), "file_url")
    attempts = materialize(spark, attempts.select(own.alias("source_url"), F.col("file_url").alias("url"), "fetch_id", "fetched_at"), "downloads")
    wanted = attempts.select(F.col("source_url").alias("url"), N.base_name(N.url_path("url")).alias("relative_path"))
    staged = fetch_files(spark, wanted, remote_files.withColumn("file_url", own), staging_dir).filter(F.col("status") == "staged")
    manifest = staged.select(
        "staged_path", "relative_path", F.col("relative_path").alias("file_name"), F.col("url").alias("source_url"),
        F.col("relative_path").alias("source_file"), F.lit(None).cast("string").alias("default_group"), F.lit(M.LISTED).alias("origin_kind"),
    )
    manifest = materialize(spark, manifest, "download-manifest")
    merged = MG.merge_files(spark, manifest, require_rows=False)
    files = merged.read_files().select("staged_path", F.col("file_key").alias(R.FILE_KEY)).join(manifest.select("staged_path", "source_url"), "staged_path")
    return text_rows(merged, files.join(attempts, "source_url").drop("staged_path", "source_url"), required, optional)


def beneficiary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly beneficiaries and complaints of every operator, from all downloads of the overwritten index file."""
    ws = _ws(spark, tables_dir)
    urls = ws.catalog.filter((F.col("dataset") == COMPLAINTS) & N.extension(N.base_name(N.url_path("url"))).isin(N.TABULAR_EXTENSIONS))
    columns = ["QTD_BENEFICIARIOS", "QTD_RECLAMACOES", "COBERTURA"]
    return IN.beneficiary_history(file_versions(spark, urls, ws.tables.remote_files, ws.output_dir("index-downloads"), ["REGISTRO_ANS", "COMPETENCIA"], columns))
