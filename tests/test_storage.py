"""How tables are stored."""

from tenantflat.session import apply_job_conf, written


def test_tables_are_stored_with_strong_compression(spark, tmp_path):
    apply_job_conf(spark)
    written(spark.range(10), str(tmp_path / "t"))
    assert list((tmp_path / "t").glob("*.zstd.parquet"))
