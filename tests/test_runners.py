"""The command-line runner and continuously running streams."""

from helpers import assert_same_rows, data_dir
from pricewake.cli import main
from pricewake.plans.ledger import run_run_ledger
from pricewake.session import run_dir


def test_cli_writes_the_job_result(spark):
    root = data_dir("sf0.001")
    out = f"{run_dir(spark, 'test-cli')}/run_ledger"
    main(["run_ledger", root, out])
    want = run_run_ledger(spark, root).toPandas()
    assert_same_rows(spark.read.parquet(out).toPandas(), want, list(want.columns))
