import pytest
from landlake.operators.embedding import hashing_encoder
from landlake.plans import index_build

ENCODER = hashing_encoder(256)


def _corpus(spark):
    # Made-up listing texts for the test.
    rows = [("a/1.txt", "1.txt", "Bán căn hộ Quận 9, 70m2, giá 2.5 tỷ\n\nGần chợ."),
            ("a/2.txt", "2.txt", "Cho thuê nhà quận 2, giá 1 tỷ"),
            ("b/3.txt", "3.txt", "Bán đất nền " + "rộng " * 200)]
    return spark.createDataFrame(rows, "file_path string, source string, text string")


def test_build_reports_counts(spark, scratch):
    build = index_build.build_index(_corpus(spark), f"{scratch}/index", ENCODER)
    props = build.manifest["properties"]
    assert props["raw_docs"] == 3
    assert props["chunks"] == index_build.index_chunks(_corpus(spark)).count()
