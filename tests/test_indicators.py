"""Care events and indicators on small invented rows, with results worked out by hand."""

import datetime as dt

import pytest

from tabulon.operators import indicators as IN
from tabulon.plans.jobs_indicators import file_versions

JAN, FEB, MAR, MAY = (dt.date(2024, m, 1) for m in (1, 2, 3, 5))
EVENT = dict(zip(IN.OPTIONAL_EVENT_COLUMNS, ["202401", "1", "SP", "9", "<1", "F", "E", "3", "1.5"])) | {"ID_EVENTO_ATENCAO_SAUDE": "e", "VL_TOTAL_PAGO": "10,25", "setting": "hospital", "source_file": "b"}


def frame(spark, rows, columns=None):
    columns = columns or sorted({c for r in rows for c in r})
    return spark.createDataFrame([[r.get(c) for c in columns] for r in rows], ", ".join(f"{c} string" for c in columns))


def test_events_are_typed_repeats_joined_and_bad_rows_kept(spark):
    bad = {
        "no event id": {"ID_EVENTO_ATENCAO_SAUDE": None}, "invalid month": {"ANO_MES_EVENTO": "202413"}, "invalid stay": {"TEMPO_DE_PERMANENCIA": "3 d"},
        "invalid informed amount": {"VL_TOTAL_INFORMADO": "1.234,5"}, "invalid paid amount": {"VL_TOTAL_PAGO": "1.234"},
    }
    odd = {"ANO_MES_EVENTO": "202312", "TEMPO_DE_PERMANENCIA": None, "VL_TOTAL_INFORMADO": None, "VL_TOTAL_PAGO": "-7"}
    rows = [EVENT, EVENT | {"source_file": "a", "VL_TOTAL_INFORMADO": "1,50"}, EVENT | odd, *[EVENT | b for b in bad.values()], EVENT | {"ANO_MES_EVENTO": None}]
    events, rejected = IN.treat_events(frame(spark, rows))
    assert sorted(tuple(r) for r in events.collect()) == [
        ("hospital", "e", dt.date(2023, 12, 1), "1", "SP", "9", "<1", "F", "E", None, None, -700, "b", 1),
        ("hospital", "e", JAN, "1", "SP", "9", "<1", "F", "E", 3, 150, 1025, "a", 2),
    ]
    assert sorted(r.reason for r in rejected.collect()) == sorted([*bad, "invalid month"])


@pytest.fixture(scope="module")
def events(spark):
    rows = [("h", "SP", JAN, 100, "1", "A"), ("h", "SP", JAN, 300, "1", "A"), ("h", "SP", FEB, 200, "2", "A"), ("h", "SP", FEB, None, "1", "A"), ("h", "SP", MAY, 50, "1", "A")]
    rows += [("h", None, FEB, None, "2", "B"), ("h", None, MAR, 7, None, "B"), ("o", "SP", MAR, 0, "2", None)]
    return spark.createDataFrame(rows, "setting string, state string, month date, paid_cents long, operator string, municipality string")


def test_cost_trend_never_bridges_a_gap(events):
    assert {tuple(r) for r in IN.cost_trend(events).collect()} == {
        ("h", "SP", JAN, 2, 400, 200.0, None), ("h", "SP", FEB, 2, 200, 200.0, -0.5), ("h", "SP", MAY, 1, 50, 50.0, None),
        ("h", None, FEB, 1, None, None, None), ("h", None, MAR, 1, 7, 7.0, None), ("o", "SP", MAR, 1, 0, 0.0, None),
    }


def test_municipality_coverage(events):
    assert {tuple(r) for r in IN.municipality_coverage(events).collect()} == {("1", "A", 4, JAN, MAY, 2, 0.8, False), ("2", "A", 1, FEB, FEB, 0, 0.2, True), ("2", "B", 1, FEB, FEB, 0, 1.0, False)}


def test_hospital_network(spark):
    columns = ["SG_UF", "TP_PRESTADOR", "CD_CNES", "CD_OPERADORA", "CD_PLANO", "LG_URGENCIA"]
    rows = [("SP", "g", "01", "1", "p", "S"), ("SP", "g", "01", "1", "p", "S"), ("SP", "g", "02", "1", None, None), ("SP", "g", "1", "2", "p", "N"), ("SP", "g", None, "3", "p", "S"), (None, "g", "01", None, "p", None)]
    got = IN.hospital_network(frame(spark, [dict(zip(columns, r)) for r in rows], columns)).collect()
    assert {tuple(r) for r in got} == {("SP", "g", 3, 1, 2, 2, 2 / 3), (None, "g", 1, 0, 0, 0, None)}


def test_price_adjustments(spark):
    columns = ["DT_INICIO_APLICACAO", "PERCENTUAL", "QT_BENEFICIARIOS", "TIPO_CONTRATACAO", "SG_UF", "content"]
    rows = [("01/02/2024", "10,5", "1", "c", None, "a"), ("01/02/2024", "10,5", "1", "c", None, "a"), ("29/02/2024", "-2.5", "3", "c", None, "b"), ("31/12/2023", "1", "0", "c", "SP", "c")]
    rows += [("30/02/2024", "1", "1", "c", None, "d"), ("01/02/2024", "1%", "1", "c", None, "e"), ("01/02/2024", "1", "1.5", "c", None, "f"), (None, None, None, None, None, "g")]
    notices, rejected = IN.price_notices(frame(spark, [dict(zip(columns, r)) for r in rows], columns))
    assert {tuple(r) for r in IN.price_adjustments(notices).collect()} == {(2024, "c", None, 2, 4, 0.75), (2023, "c", "SP", 1, 0, None)}
    assert sorted(r.reason for r in rejected.collect()) == ["invalid date", "invalid date", "invalid number of people", "invalid percentage"]


def test_operator_scorecard(spark, events):
    complaints = [("1", "202401", "N", "5", "1", "a"), ("1", "202401", None, "7", "x", "b"), ("1", "202401", None, "7", "x", "b"), ("1", "202312", "M", "99", "9", "c"), (None, "202401", "Z", "1", "1", "d")]
    columns = ["REGISTRO_ANS", "COMPETENCIA", "RAZAO_SOCIAL", "QTD_BENEFICIARIOS", "QTD_RECLAMACOES", "content"]
    resolution = frame(spark, [dict(REGISTRO_ANS="3", COMPETENCIA="202301", TAXA_RESOLUTIVIDADE=t, content=t) for t in ("50,5", "60.5", "-")], ["REGISTRO_ANS", "COMPETENCIA", "RAZAO_SOCIAL", "TAXA_RESOLUTIVIDADE", "content"])
    network = frame(spark, [dict(CD_OPERADORA="1", CD_CNES=c) for c in ("01", "1", "1")])
    got = IN.operator_scorecard(frame(spark, [dict(zip(columns, r)) for r in complaints], columns), resolution, network, events).collect()
    assert {tuple(r) for r in got} == {("1", "M", 12, 1, None, 2, 6.0, 450, 37.5), ("2", None, None, None, None, None, None, 200, None), ("3", None, None, None, 55.5, None, None, None, None)}


def test_event_billing(spark):
    columns = "setting string, event_id string, informed_cents long"
    events = spark.createDataFrame([("h", "same", 100), ("h", "same", 50), ("h", "more", 100), ("h", "bare", 7), ("h", "unknown", None), ("o", "alone", 5)], columns)
    items = [("h", "same", "1"), ("h", "same", "0,50"), ("h", "same", "x"), ("h", "more", "1.01"), ("h", "alone", None), ("h", "unknown", "0"), ("h", None, "9")]
    names = ["setting", "ID_EVENTO_ATENCAO_SAUDE", "VL_ITEM_EVENTO_INFORMADO"]
    got = IN.event_billing(events, frame(spark, [dict(zip(names, r)) for r in items], names)).collect()
    assert {tuple(r) for r in got} == {
        ("h", "same", 150, 3, 150, "equal"), ("h", "more", 100, 1, 101, "differs"), ("h", "bare", 7, 0, None, "no_items"),
        ("h", "alone", None, 1, 0, "no_event"), ("h", "unknown", None, 1, 0, "differs"), ("o", "alone", 5, 0, None, "no_items"),
    }


def test_procedure_spending(spark):
    names = ["CD_TABELA_REFERENCIA", "CD_PROCEDIMENTO", "VL_ITEM_PAGO_FORNECEDOR"]
    items = [("22", "01", "1,5"), ("22", "01", "1,5"), ("22", "1", "3"), ("20", "01", "x"), ("20", "01", None), ("22", "A1", "9"), (None, "01", "9")]
    terms = [("TUSS_p.csv", "01", "old", "2020-01-01"), ("TUSS_p.csv", "01", "b", "2021-01-01"), ("TUSS_p.csv", "01", "a", "2021-01-01"), ("TUSS_q.csv", "1", "other table", None), ("TUSS_m.csv", "01", "undated", None)]
    fields = ["file_name", "CODIGO_TERMO", "TERMO", "DT_INICIO_VIGENCIA"]
    tables = frame(spark, [{"TABELA": "22", "NOME": "p"}, {"TABELA": "22", "NOME": "p"}, {"TABELA": "20", "NOME": "m"}])
    got = IN.procedure_spending(frame(spark, [dict(zip(names, r)) for r in items], names), frame(spark, [dict(zip(fields, r)) for r in terms], fields), tables)
    assert {tuple(r) for r in got.collect()} == {("22", "01", "a", 2, 300, 1), ("22", "1", None, 1, 300, 1), ("20", "01", "undated", 2, 0, 3)}


def test_beneficiary_history_of_an_overwritten_file(spark, scratch):
    # Made-up downloads of one file: the last good one corrects February and drops operator 2 from it.
    head = "registro_ans;COBERTURA;COMPETENCIA;QTD_BENEFICIARIOS;QTD_RECLAMACOES\n"
    bodies = [
        (1, 1, "1;m;202401;10;1\n1;m;202401;10;1\n1;m;202401;5;x\n2;m;202401;7;0\n1;m;202402;99;9\n2;m;202402;8;0\n", 200),
        (2, 2, "1;m;202402;20;2\n;m;202402;1;1\n1;m;202413;1;1\n1;m;202404;30;3\n", 200),
        (3, 3, "1;m;202401;0;0\n", 500),
    ]
    url, day = "https://a.example/I.csv", lambda d: dt.datetime(2024, 5, d)
    log = [(i, url, day(d), day(d), status, "text/csv", None, (head + body).encode()) for i, d, body, status in bodies]
    schema = "fetch_id long, file_url string, fetched_at timestamp_ntz, logged_at timestamp_ntz, status int, content_type string, declared_length long, body binary"
    expected = {("1", "m", JAN, 15, 1, None), ("2", "m", JAN, 7, 0, None), ("1", "m", FEB, 20, 2, 5), ("1", "m", dt.date(2024, 4, 1), 30, 3, None)}
    urls = spark.createDataFrame([(url,)], "url string")
    for n, rows in enumerate((log, [*log[::-1], log[0]])):
        versions = file_versions(spark, urls, spark.createDataFrame(rows, schema), f"{scratch}/{n}", ["REGISTRO_ANS", "COMPETENCIA"], ["COBERTURA", "QTD_BENEFICIARIOS", "QTD_RECLAMACOES"])
        assert {tuple(r) for r in IN.beneficiary_history(versions).collect()} == expected
