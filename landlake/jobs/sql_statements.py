"""Reference SQL of the jobs whose result plain SQL can state exactly.

Each statement reads the input tables as views named after them and is kept
in a ``.sql`` file beside the job code, named for what it computes.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

REFERENCE_SQL = ["path_attributes", "scan_text_tree", "message_key", "publish_summary", "extract_listing_ids",
                 "classify_responses", "crawl_frontier", "load_crawl_state", "accumulate_ids",
                 "crawl_progress", "discovery_by_page", "crawl_round", "drop_gone_ids",
                 "merge_raw_listings", "top_k_search", "knn_self_join"]


def reference_sql(name: str) -> str:
    """The SQL statement stored for one job."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    """Every stored SQL statement, by job name."""
    return {name: reference_sql(name) for name in REFERENCE_SQL}
