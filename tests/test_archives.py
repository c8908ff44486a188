"""Recursive archive expansion: outcomes, lineage, depth limit, collisions."""

from pyspark.sql import functions as F

from helpers import stage, zip_bytes
from tabulon.operators import archives as AR


def outer(spark, scratch, name, data, url):
    path = stage(scratch, url, name, data)
    return spark.createDataFrame([(url, path, [name], 0, name.split("_")[-1].split(".")[0].upper())], AR.ARCHIVE_SCHEMA)


def sample_zip():
    inner = zip_bytes({"b.csv": b"x\n1\n"})
    deeper = zip_bytes({"deep.zip": zip_bytes({"c.csv": b"y\n2\n"})})
    return zip_bytes(
        {
            "dir/": b"",
            "dir/a.csv": b"x\n1\n",
            "sub/Y_DET.zip": inner,
            "dicionario.zip": inner,
            "readme.pdf": b"%PDF",
            "broken.zip": b"PK\x03\x04 not a zip",
            "../escape.csv": b"x\n",
            "n/two.zip": deeper,
        }
    )


def test_outcomes_and_lineage(spark, scratch):
    arch = outer(spark, scratch, "X_CONS.zip", sample_zip(), "https://example.test/1/X_CONS.zip")
    rows = {r["source_file"]: r for r in AR.expand_archives(spark, arch, scratch).collect()}

    def get(k):
        return rows[k]["outcome"], rows[k]["depth"]

    assert get("X_CONS.zip::dir/a.csv") == ("staged", 0)
    assert get("X_CONS.zip::sub/Y_DET.zip") == ("opened", 0)
    assert get("X_CONS.zip::Y_DET.zip::b.csv") == ("staged", 1)
    assert rows["X_CONS.zip::Y_DET.zip::b.csv"]["default_group"] == "CONS"
    assert get("X_CONS.zip::dicionario.zip") == ("ignored", 0)
    assert get("X_CONS.zip::readme.pdf") == ("ignored", 0)
    assert get("X_CONS.zip::broken.zip") == ("error", 0)
    assert get("X_CONS.zip::../escape.csv") == ("error", 0)
    assert get("X_CONS.zip::two.zip::deep.zip::c.csv") == ("staged", 2)
    assert "X_CONS.zip::dir/" not in rows
    assert rows["X_CONS.zip::Y_DET.zip::b.csv"]["lineage"] == ["X_CONS.zip", "Y_DET.zip", "b.csv"]


def test_depth_limit(spark, scratch):
    arch = outer(spark, scratch, "X_CONS.zip", sample_zip(), "https://example.test/2/X_CONS.zip")
    rows = {r["source_file"]: r["outcome"] for r in AR.expand_archives(spark, arch, scratch, max_depth=1).collect()}
    assert rows["X_CONS.zip::n/two.zip"] == "opened"
    assert rows["X_CONS.zip::two.zip::deep.zip"] == "error"
    assert "X_CONS.zip::two.zip::deep.zip::c.csv" not in rows
    rows0 = {r["source_file"]: r["outcome"] for r in AR.expand_archives(spark, arch, scratch, max_depth=0).collect()}
    assert rows0["X_CONS.zip::sub/Y_DET.zip"] == "error" and rows0["X_CONS.zip::dir/a.csv"] == "staged"


def test_same_name_in_two_folders_both_survive(spark, scratch):
    a = outer(spark, scratch, "X_CONS.zip", zip_bytes({"a.csv": b"x\n1\n"}), "https://example.test/a/X_CONS.zip")
    b = outer(spark, scratch, "X_CONS.zip", zip_bytes({"a.csv": b"x\n2\n"}), "https://example.test/b/X_CONS.zip")
    out = AR.expand_archives(spark, a.unionByName(b), scratch).filter(F.col("outcome") == "staged").collect()
    paths = {r["staged_path"] for r in out}
    assert len(out) == 2 and len(paths) == 2
    assert sorted(open(p, "rb").read() for p in paths) == [b"x\n1\n", b"x\n2\n"]


def test_unreadable_outer_zip(spark, scratch):
    arch = outer(spark, scratch, "bad_X.zip", b"not a zip", "https://example.test/bad_X.zip")
    rows = AR.expand_archives(spark, arch, scratch).collect()
    assert [(r["source_file"], r["outcome"], r["depth"]) for r in rows] == [("bad_X.zip", "error", 0)]
    inv = AR.archive_inventory(AR.expand_archives(spark, arch, scratch)).collect()[0]
    assert (inv["n_members"], inv["n_errors"]) == (1, 1)


def test_inner_zips_of_one_name_keep_all_rows(spark, scratch):
    data = zip_bytes({f"{d}/x.zip": zip_bytes({"d.csv": f"x\n{d}\n".encode()}) for d in "abc"})
    arch = outer(spark, scratch, "Z.zip", data, "https://example.test/Z.zip")
    staged = AR.expand_archives(spark, arch, scratch).filter("outcome = 'staged'").collect()
    assert sorted(open(r.staged_path).read() for r in staged) == ["x\na\n", "x\nb\n", "x\nc\n"]
