"""Name, path and URL rules."""

import pytest
from pyspark.sql import functions as F

from tabulon.functions import names as N


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


GROUPS = [
    ("AC_202401_HOSP_CONS.zip", "CONS"),
    ("AC_202401_HOSP_DET.zip", "DET"),
    ("pda-043-rpc-201505.csv", "043_RPC_2015"),
    ("nota_tecnica_vcm_faixa_etaria.zip", "ETARIA"),
    ("produtos_e_prestadores_hospitalares.zip", "HOSPITALARES"),
    ("pda-048-taxa_de_resolutividade.csv", "RESOLUTIVIDADE"),
    ("pda-043-201505.csv", "201505"),
    ("rede_região sul.csv", "REGIAO SUL"),
    ("a.tar.zip", "A.TAR"),
    ("___.csv", "SEM_GRUPO"),
    ("PDA-1-x-202412.csv", "1_X_2024"),
]


@pytest.mark.parametrize("name,group", GROUPS)
def test_merge_group_key(spark, name, group):
    assert one(spark, N.merge_group_key, name) == group


def test_default_group_wins_and_stays_text(spark):
    df = spark.createDataFrame([("x_CONS.csv", "007"), ("x_CONS.csv", ""), ("x_CONS.csv", None)], "n string, d string")
    got = [r["g"] for r in df.select(N.merge_group_key("n", "d").alias("g")).collect()]
    assert got == ["007", "CONS", "CONS"]


@pytest.mark.parametrize(
    "group,label",
    [("REGIAO SUL", "REGIAO_SUL"), ("A.TAR", "A_TAR"), ("043_RPC_2015", "043_RPC_2015"), ("***", "SEM_GRUPO"), ("ação", "ACAO")],
)
def test_group_label(spark, group, label):
    assert one(spark, N.group_label, group) == label


def test_slugify(spark):
    assert one(spark, N.slugify, " Saúde - 2024/Q1 ") == "Saude_2024_Q1"
    assert one(spark, N.slugify, "***") is None
    assert one(spark, N.slugify, "TISS hosp. ＳＰ") == "TISS_hosp_SP"


def test_fold_accents_compatibility_and_idempotence(spark):
    # full-width letters, the fi ligature and a superscript two decompose
    assert one(spark, N.fold_accents, "Ação ＳＰ ﬁ x²") == "Acao SP fi x2"
    once = one(spark, N.fold_accents, "Ĉrème brûlée  ")
    assert once == "Creme brulee  "
    assert one(spark, N.fold_accents, once) == once
    assert one(spark, N.fold_accents, None) is None


@pytest.mark.parametrize(
    "url,kind",
    [
        ("https://h/a.ZIP?x=1", "zip"),
        ("ftp://h/a.ods", "tabular"),
        ("ftp://h/d", "ftp_folder"),
        ("https://h/a.pdf", "http_page"),
        ("sftp://h/a.csv", "rejected"),
        ("HTTPS://h/dir/", "http_page"),
        ("h/a.csv", "rejected"),
    ],
)
def test_source_kind(spark, url, kind):
    assert one(spark, N.source_kind, url) == kind


@pytest.mark.parametrize(
    "name,excluded",
    [("DICIONÁRIO_2023.ods", True), ("meudicionario.csv", True), ("data.csv", False), ("dicionario", True), ("x.dicionario", False)],
)
def test_dictionary_rule(spark, name, excluded):
    assert one(spark, N.is_dictionary_name, name) is excluded


def test_folder_names_are_not_tested(spark):
    assert one(spark, lambda c: N.is_dictionary_name(N.base_name(c)), "DICIONARIO/data.csv") is False


def test_extension_and_stem(spark):
    rows = spark.createDataFrame([("a.tar.ZIP",), (".bashrc",), ("noext",), ("x.",)], "n string")
    got = [(r["e"], r["s"]) for r in rows.select(N.extension("n").alias("e"), N.stem("n").alias("s")).collect()]
    assert got == [(".zip", "a.tar"), ("", ".bashrc"), ("", "noext"), (".", "x")]


def test_path_parts(spark):
    df = spark.createDataFrame(
        [("ftp://u@h.example:2121/a%20b/c%2Bd.CSV",), ("https://h.example/x%20y/f.csv?q=1#top",), ("https://h.example/dir/",)],
        "u string",
    )
    got = [r["p"].asDict() for r in df.select(N.path_parts("u").alias("p")).collect()]
    assert got[0] == {"scheme": "ftp", "host": "h.example", "port": 2121, "path": "/a b/c+d.CSV", "name": "c+d.CSV", "stem": "c+d", "extension": ".csv"}
    assert got[1]["path"] == "/x%20y/f.csv" and got[1]["port"] is None and got[1]["name"] == "f.csv"
    assert got[2]["name"] == "" and got[2]["extension"] == ""


def test_strip_blanks(spark):
    assert one(spark, N.strip_blanks, "\t https://h/a.csv  \n") == "https://h/a.csv"
