import pytest
from oracle import assert_same, data_dir

from cleanroom.operators import manifest as mf
from cleanroom.plans import review
from cleanroom.sources.stored_queue import StoredQueue


@pytest.mark.parametrize("by", ["id", "confidence"])
def test_every_stored_page_equals_the_computed_one(spark, tmp_out, by):
    manifest = review.manifest(spark, data_dir("sf0.01")).limit(50).persist()
    stored = StoredQueue(spark, f"{tmp_out}/queue", block_rows=16)
    rows = stored.write(manifest, by)
    assert rows == manifest.count() > 40
    whole = [tuple(r) for r in mf.review_queue(manifest, size=rows, by=by).collect()]
    for page in range(rows // 7 + 2):  # the last page is after the end; some pages lie in two blocks
        assert [tuple(r) for r in stored.page(page, size=7).collect()] == whole[page * 7 : page * 7 + 7]


def test_a_page_opens_only_its_block(spark, tmp_out):
    stored = StoredQueue(spark, f"{tmp_out}/queue", block_rows=10)
    stored.write(review.manifest(spark, data_dir("sf0.01")))
    assert len(stored.read().inputFiles()) > 3
    assert {path.split("block=")[1].split("/")[0] for path in stored.page(3, size=10).inputFiles()} == {"3"}


def test_an_empty_queue_has_no_pages(spark, tmp_out):
    stored = StoredQueue(spark, f"{tmp_out}/queue")
    assert stored.write(review.manifest(spark, data_dir("sf0.01")).limit(0)) == 0
    assert stored.page(0).isEmpty()


def test_list_of_pages_matches_sql(spark, tmp_out):
    for name in ("sf0.01", "odd"):
        assert_same(review.review_queue_pages(spark, data_dir(name), f"{tmp_out}/{name}"), data_dir(name), review.REVIEW_QUEUE_PAGES_SQL)
