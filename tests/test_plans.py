import contextlib
import io

from landlake.jobs import crawl, listings, retrieval


def _plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_no_pairwise_joins(spark, medium):
    for df in (retrieval.filtered_similarity_join(spark, medium),
               retrieval.knn_self_join(spark, medium),
               listings.filter_listings(spark, medium),
               crawl.crawl_round(spark, medium)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_search_scores_in_cogrouped_cells(spark, medium):
    plan = _plan(retrieval.similarity_join(spark, medium))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "row_number" in plan
    assert "WindowGroupLimit" in plan


def test_single_vector_search_is_one_pass(spark, medium):
    plan = _plan(retrieval.top_k_search(spark, medium))
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan
