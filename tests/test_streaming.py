"""Restarts and replays of the streaming jobs add no rows twice."""

import os
import tempfile
from ridgeline.streaming.ingest import ingest_landed_files, orders_flow


def _write_topic(spark, folder, name, rows):
    spark.createDataFrame(rows, "msg_offset long, topic string, value binary").write.parquet(
        os.path.join(folder, name)
    )


def test_ingest_takes_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(base, "landing", "incoming")
    os.makedirs(os.path.join(landing, "202401010000"))
    # Landed files made up for the test.
    with open(os.path.join(landing, "202401010000", "orders_1.csv"), "w") as fh:
        fh.write('1,7,F,10.50,2024-01-01,1-URGENT,Clerk#1,0,"a, b"\n\n2,7,O,x,2024-01-02,2-HIGH,Clerk#2,0,c\n')
    with open(os.path.join(landing, "202401010000", "customer_1.csv"), "w") as fh:
        fh.write("7,Customer#7,addr,3,11-111,5.00,BUILDING,hi\n")
    out = ingest_landed_files(spark, os.path.join(base, "landing"), os.path.join(base, "raw"))
    orders = spark.read.parquet(out["orders"]).collect()
    assert len(orders) == 2
    assert {r.o_comment for r in orders} == {"a, b", "c"}
    assert [r.o_totalprice for r in orders if r.o_orderkey == 2] == [None]
    ingest_landed_files(spark, os.path.join(base, "landing"), os.path.join(base, "raw"))
    assert spark.read.parquet(out["orders"]).count() == 2
    os.makedirs(os.path.join(landing, "202401020000"))
    with open(os.path.join(landing, "202401020000", "orders_1.csv"), "w") as fh:
        fh.write("3,7,F,1.00,2024-01-03,1-URGENT,Clerk#1,0,d\n")
    ingest_landed_files(spark, os.path.join(base, "landing"), os.path.join(base, "raw"))
    batches = sorted(str(r.batch_id) for r in spark.read.parquet(out["orders"]).collect())
    assert batches == ["202401010000", "202401010000", "202401020000"]
    assert spark.read.parquet(out["customers"]).count() == 1


def test_orders_flow_reruns_replace_batch_totals(spark):
    base = tempfile.mkdtemp(prefix="flow-")
    folder = os.path.join(base, "landing", "incoming", "202401010000")
    os.makedirs(folder)
    # Landed files made up for the test: two customers share a name.
    with open(os.path.join(folder, "orders_1.csv"), "w") as fh:
        fh.write("1,7,F,10.50,2024-01-01,x,c,0,a\n2,8,F,1.25,2024-01-01,x,c,0,b\n3,7,O,9.00,2024-01-01,x,c,0,c\n")
    with open(os.path.join(folder, "customer_1.csv"), "w") as fh:
        fh.write("7,Same Name,a,1,p,0,s,c\n8,Same Name,a,1,p,0,s,c\n")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    path = orders_flow(spark, landing, out)
    first = [(r.customer_name, str(r.order_total_price)) for r in spark.read.parquet(path).collect()]
    assert first == [("Same Name", "11.75")]
    orders_flow(spark, landing, out, batches=["202401010000"])
    assert spark.read.parquet(path).count() == 1
