"""Tables stored as one file or as several, and refreshes that must notice changed inputs."""

import shutil

from bayledger.operators.scope import Scope
from bayledger.plans import mart_refresh, refresh, reports

from .conftest import folder

NAMES = ("ledger", "workbook_cells", "store_metrics", "locations", "workdays", "active_stores", "cost_classes", "account_overrides")


def copied(tmp_path, spark=None, parts=()):
    for name in NAMES:
        if name in parts:
            spark.read.parquet(f"{folder('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        else:
            shutil.copyfile(f"{folder('sf0.001')}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_refresh_key_notices_a_file_replaced_under_the_same_name(spark, tmp_path):
    place = copied(tmp_path)
    key = lambda: refresh.scope_key(inp := reports.Inputs(spark, place), inp.resolve(Scope()))
    before = key()
    assert before == key()
    shutil.copyfile(f"{folder('sf0.01')}/ledger.parquet", f"{place}/ledger.parquet")
    spark.catalog.refreshByPath(place)
    assert key() != before


def test_mart_notices_changed_cost_classes(spark, tmp_path):
    place, table = copied(tmp_path), str(tmp_path / "mart")
    assert mart_refresh.refresh_store_month_mart(spark, place, table)
    assert not mart_refresh.refresh_store_month_mart(spark, place, table)
    classes = spark.createDataFrame(spark.read.parquet(f"{place}/cost_classes.parquet").limit(5).collect())
    classes.write.mode("overwrite").parquet(f"{place}/new")
    shutil.move(f"{place}/cost_classes.parquet", f"{place}/old")
    shutil.move(f"{place}/new", f"{place}/cost_classes.parquet")
    assert mart_refresh.refresh_store_month_mart(spark, place, table)
