from starledger.operators.products import (
    UNKNOWN_LABELS,
    base_reviews,
    merge_labels,
    prepare_metadata,
)
from tests.support import product, products, review, collect_rows, silver

NO_TITLE, NO_MAIN, NO_LEAF = UNKNOWN_LABELS.values()


def test_defaults_missing_labels_and_trims_blank_labels(spark):
    catalog_df = products(
        spark,
        product(parent_asin="A", title=None, main_category=None, categories=None),
        product(
            parent_asin="B", title=" ", main_category="", categories=["Books", " "]
        ),
        product(parent_asin="C", categories=[]),
        product(parent_asin="D", categories=["Books", None]),
        product(parent_asin=" "),
        product(parent_asin=None),
    )
    assert collect_rows(prepare_metadata(catalog_df)) == [
        ("A", NO_TITLE, NO_MAIN, NO_LEAF),
        ("B", "", "", ""),
        ("C", "A Book", "Books", NO_LEAF),
        ("D", "A Book", "Books", NO_LEAF),
    ]


def test_metadata_deduplication_keeps_lexicographically_smallest_row(spark):
    catalog_df = products(
        spark,
        product(parent_asin="X", title="B", main_category="A"),
        product(parent_asin=" X ", title="A", main_category="Z"),
        product(parent_asin="x", title="C"),
    )
    assert collect_rows(prepare_metadata(catalog_df)) == [
        ("X", "A", "Z", "Novels"),
        ("x", "C", "Books", "Novels"),
    ]


def test_label_join_does_not_drop_or_duplicate_reviews(spark):
    labels_df = prepare_metadata(
        products(spark, product(), product(), product(parent_asin="UNREVIEWED"))
    )
    parent_asins = [None, "", "PARENT0001", "parent0001"]
    reviews_df = silver(
        spark,
        *(
            review(user_id=str(i), parent_asin=asin)
            for i, asin in enumerate(parent_asins)
        )
    )
    assert collect_rows(
        base_reviews(reviews_df, labels_df), "parent_asin", "parent_title"
    ) == list(zip(parent_asins, [NO_TITLE, NO_TITLE, "A Book", NO_TITLE]))


def test_merge_labels_upserts_without_deleting(spark):
    existing_df = products(
        spark, *(product(parent_asin=key) for key in ("changed", "not crawled", "same"))
    )
    incoming_df = products(
        spark,
        product(parent_asin="changed", title="a book"),
        product(parent_asin="same"),
        product(parent_asin="new"),
        {"parent_asin": "new and bare"},
    )
    merged_df = merge_labels(
        prepare_metadata(existing_df), prepare_metadata(incoming_df)
    )
    assert collect_rows(
        merged_df, "parent_asin", "parent_title", "action", "relabels"
    ) == [
        ("changed", "a book", "updated", True),
        ("new", "A Book", "inserted", True),
        ("new and bare", NO_TITLE, "inserted", False),
        ("not crawled", "A Book", "unchanged", False),
        ("same", "A Book", "unchanged", False),
    ]
