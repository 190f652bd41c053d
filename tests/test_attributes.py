import pytest
from pyspark.sql import functions as F

from landlake.functions.attributes import extract_area, extract_location, extract_price

CASES = [
    ("Giá 2.5 TỶ, 70m2, Quận 9", 2.5e9, 70, "quận 9"),
    ("2 tỷ hoặc 3 tỷ", 2e9, None, None),
    ("2,5 tỷ", 5e9, None, None),
    ("3 tỷ 500 triệu", 3e9, None, None),
    ("1.250.5 tỷ", 250.5e9, None, None),
    ("1.07 tỷ", 1070000000.0, None, None),
    ("850 triệu", None, None, None),
    ("70.5m2", None, 5, None),
    ("1.200 m2", None, 200, None),
    ("70 m²", None, None, None),
    ("quận9", None, None, "quận9"),
    ("QUẬN  12", None, None, "quận  12"),
    ("Quận Cầu Giấy", None, None, None),
    ("Q.9", None, None, None),
    ("phường 3, Quận 7", None, None, "quận 7"),
    ("diện tích: 95m2 (sàn 190m2)", None, 95, None),
    ("70M2", None, 70, None),
    ("giá 2 tỷ, 80 m2, quận 5", 2e9, 80, "quận 5"),
    ("giá ２.５ tỷ, ７０m2, Quận １１", 2.5e9, 70, "quận １１"),
    ("99999999999999999999 m2", None, None, None),
    ("giá 2 tỷ", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def extracted(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(CASES)], "i int, text string")
    rows = df.select("i", extract_price(F.col("text")).alias("price"),
                     extract_area(F.col("text")).alias("area"),
                     extract_location(F.col("text")).alias("location")).collect()
    return {r.i: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_attribute_case(extracted, i):
    text, price, area, location = CASES[i]
    row = extracted[i]
    assert (row.price, row.area, row.location) == (price, area, location), text
