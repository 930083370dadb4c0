"""Sources, sinks and frame operators, checked by round trips through a fresh folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.operators.frames import drop_null_keys, ensure_columns, keep_first, union_distinct
from refinery.sources import files


def test_csv_round_trip_and_null_tokens(spark, scratch_dir):
    path = f"{scratch_dir}/in.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,name,note\n1,"Doe, Ana",NA\n2, padded ,"say ""hi"""\n3,,n/a\n')
    df = files.read_csv(spark, path)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", "Doe, Ana", None), ("2", " padded ", 'say "hi"'), ("3", None, None)]
    files.write_csv(df, f"{scratch_dir}/out")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{scratch_dir}/out")
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_json_isolates_bad_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/j")
    with open(f"{scratch_dir}/j/a.json", "w", encoding="utf-8") as fh:
        fh.write('{"name": "Ñandú", "n": 1}')
    with open(f"{scratch_dir}/j/b.json", "w", encoding="utf-8") as fh:
        fh.write('{"name": broken')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    good, bad = files.read_json(spark, f"{scratch_dir}/j", schema)
    assert [tuple(r) for r in good.collect()] == [("Ñandú", 1)]
    assert [r["path"].rsplit("/", 1)[-1] for r in bad.collect()] == ["b.json"]
    files.write_json(good.withColumn("none", F.lit(None).cast("string")), f"{scratch_dir}/o")
    text = "".join(open(os.path.join(f"{scratch_dir}/o", f), encoding="utf-8").read() for f in os.listdir(f"{scratch_dir}/o") if f.endswith(".json"))
    assert '"name":"Ñandú"' in text and '"none":null' in text


def test_read_corpus(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/c/ana b+c")
    # Made-up sheets: an invalid byte between CR and LF, an escaped name, an empty file, one that fails its checksum.
    contents = {"uno.txt": b"la luz\r\xff\ndel sol\rmar\n", "%5Fa%2Fb 50%.txt": "ñ\ufffd".encode(), "%2Ehid%25": b"x", "empty": b"", "bad.txt": b"y" * 600}
    for name, content in contents.items():
        with open(f"{scratch_dir}/c/ana b+c/{name}", "wb") as fh:
            fh.write(content)
    with open(f"{scratch_dir}/c/ana b+c/.bad.txt.crc", "wb") as fh:
        fh.write(b"crc\0" + bytes([0, 0, 2, 0]) + b"wrong   ")
    docs, found = files.read_corpus(spark, f"{scratch_dir}/c")
    assert sorted(tuple(r) for r in docs.collect()) == [
        ("ana b+c", "%5Fa%2Fb 50%.txt", "ñ"), ("ana b+c", ".hid%", "x"), ("ana b+c", "empty", ""), ("ana b+c", "uno.txt", "la luz\ndel sol\nmar\n"),
    ]
    assert {(r["doc_key"], r["length"]) for r in found.collect()} >= {("bad.txt", 600), ("empty", 0)} and found.count() == 5
    assert [r["doc_key"] for r in files.read_corpus(spark, f"{scratch_dir}/c", "u*.txt")[0].collect()] == ["uno.txt"]


def test_listed_files_in_blocks(spark, scratch_dir):
    for name in ("a,b.txt", "ñ c+%2F.txt", "d\ne", "f", "g"):
        with open(f"{scratch_dir}/{name}", "w") as fh:
            fh.write(name)
    found = spark.read.format("binaryFile").load(scratch_dir)
    scanned = sorted(r[0] for r in found.select("_metadata.file_path").collect())
    assert len(scanned) == 5 and sorted(r[0] for r in files._listed_files(found, block=2).collect()) == scanned


def test_frame_operators(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", None, "z"), ("b", 3, "w"), (None, 1, "q")], "k string, o int, v string")
    assert sorted(tuple(r) for r in keep_first(df, ["k"], ["o"]).collect() if r["k"]) == [("a", 1, "y"), ("b", None, "z")]
    assert sorted(r["k"] for r in union_distinct(df, df, column="k").collect()) == ["a", "b"]
    wide = ensure_columns(df, T.StructType([T.StructField("k", T.StringType()), T.StructField("extra", T.IntegerType())]))
    assert wide.columns == ["k", "o", "v", "extra"]
    assert drop_null_keys(df, ["k", "o"]).count() == 3


def test_replace_tables(spark, scratch_dir):
    t = {"dim_x": spark.createDataFrame([(1, "a")], "id int, name string")}
    stored = files.replace_tables(t, scratch_dir)
    assert spark.sql("SELECT count(*) AS n FROM dim_x").collect()[0]["n"] == 1
    assert stored["dim_x"].columns == ["id", "name"]
