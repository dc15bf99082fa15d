import re

import pyarrow.parquet as pq

from lienbook.session import create_small_dataframe
from lienbook.sources.layouts import to_ddl
from lienbook.storage.schemas import MONTHLY_OBSERVATIONS
from lienbook.storage.warehouse import Warehouse
from tests.support import month
from tests.test_plans import capture_physical_plans


def test_monthly_rows_are_sorted_once_by_plain_columns(spark, tmp_path):
    expected = [
        (loan_id, month(f"{year}-0{month_num}"))
        for year in (2009, 2010)
        for loan_id in (1, 2)
        for month_num in (1, 2)
    ]
    df = create_small_dataframe(spark, expected[::-1], "loan_id bigint, date date")
    df = df.selectExpr(
        "*", "0 AS agency_id", "if(loan_id > 0, '2006Q1', 'HARP') AS batch"
    )
    df = df.unionByName(
        create_small_dataframe(spark, [], to_ddl(MONTHLY_OBSERVATIONS)),
        allowMissingColumns=True,
    )
    warehouse = Warehouse(spark, str(tmp_path))
    [plan] = capture_physical_plans(
        spark, lambda: warehouse.write_batches("monthly_observations", df, "1")
    )
    [sort_node] = re.findall(r"Sort \[.*", plan)
    assert "year(" not in sort_node
    [file] = tmp_path.rglob("*.parquet")
    assert [
        (row["loan_id"], row["date"]) for row in pq.ParquetFile(file).read().to_pylist()
    ] == expected
