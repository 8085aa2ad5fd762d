"""Writers refuse existing folders; alternative code paths agree."""

from __future__ import annotations

import pytest

from tablelearn.operators import vocabulary as vocab_module
from tablelearn.operators.clustering import fit_kmeans
from tablelearn.plans import house
from tablelearn.sources.files import read_text_folder, write_libsvm_folder, write_text_folder


def test_vocabulary_paths_agree(spark, monkeypatch):
    # Made-up token lists with many ties.
    rows = [(i, [f"t{(i * j) % 37}" for j in range(1, 9)]) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, tokens array<string>")
    local = [tuple(r) for r in vocab_module.vocabulary(df, 20).orderBy("term_index").collect()]
    monkeypatch.setattr(vocab_module, "LOCAL_RANK_ROWS", 0)
    distributed = [tuple(r) for r in vocab_module.vocabulary(df, 20).orderBy("term_index").collect()]
    assert local == distributed
    assert [r[0] for r in local] == list(range(20))


def test_csv_parse_fails_on_request(spark, small_tables):
    with pytest.raises(ValueError):
        house.csv_parse(spark, small_tables, fail_on_error=True)


def test_text_folder_refuses_existing(spark, scratch):
    lines = spark.createDataFrame([("a,b",), ("",), (None,)], "line string")
    path = f"{scratch}/text"
    write_text_folder(lines, path, column="line")
    assert sorted(r["value"] for r in read_text_folder(spark, path).collect()) == ["", "a,b"]
    with pytest.raises(Exception):
        write_text_folder(lines, path, column="line")
    write_text_folder(lines, path, column="line", overwrite=True)


def test_libsvm_folder_and_model_refuse_existing(spark, scratch):
    pts = spark.createDataFrame([(1.0, 3, [0, 2], [1.5, 2.0])], "label double, size int, indices array<int>, values array<double>")
    write_libsvm_folder(pts, f"{scratch}/svm")
    with pytest.raises(Exception):
        write_libsvm_folder(pts, f"{scratch}/svm")
    model = fit_kmeans(spark.createDataFrame([([0.0, 0.0],), ([1.0, 1.0],), ([5.0, 5.0],)], "features array<double>"), 2)
    model.write().save(f"{scratch}/km")
    with pytest.raises(Exception):
        model.write().save(f"{scratch}/km")
