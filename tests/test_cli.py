"""The command-line entry finds every analysis and writes results."""

from surveyframe.__main__ import analyses


def test_lists_analyses():
    names = analyses()
    for name in ("home_vs_married", "income_change_counts", "top_bracket_layer", "variable_search",
                 "person_batch_ingest", "bracket_share"):
        assert name in names
    assert not [n for n in names if n.startswith("write_") or n.startswith("_")]


def test_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "result")
    analyses()["income_change_counts"](spark, sf0001).write.parquet(out)
    assert spark.read.parquet(out).columns == ["sigs", "total"]
