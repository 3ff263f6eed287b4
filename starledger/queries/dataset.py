"""Read a folder of input tables and derive the warehouse layers from them."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import schemas
from starledger.operators import products
from starledger.operators.joins import fits_broadcast
from starledger.operators.sentiment import LinearSentiment, WordEncoder
from starledger.operators.silver import VERSIONED_COLUMNS, silver_reviews
from starledger.operators.terms import Lexicon, extract_review_terms
from starledger.operators.validation import Admission
from starledger.plans.enrichment import Enrichment
from starledger.schemas import REVIEW_KEY, TEXT_COLUMN
from starledger.sources.scratch import materialize, create_scratch_folder
from starledger.sources.warehouse import Warehouse

# Both date cutoffs are fixed so that built-in query results do not depend on the run date.
ADMISSION = Admission(as_of=datetime(2024, 1, 1, tzinfo=UTC), last_year=2025)
DEFAULT_DIMENSIONS = 16

_JSON_LINES_SCHEMA = {"line_id": "bigint", "json_line": "string"}

# Each table is a Parquet file or folder named <table>.parquet.
INPUT_TABLES = {
    "raw_reviews": schemas.REVIEW,
    "raw_products": schemas.PRODUCT,
    "review_lines": _JSON_LINES_SCHEMA,
    "product_lines": _JSON_LINES_SCHEMA,
    "review_feed": schemas.FEED,
    "lemma_forms": {"form": "string", "lemma": "string"},
    "stop_words": {"word": "string"},
    "encoder_words": {"word": "string", "embedding": "array<float>"},
    "sentiment_weights": {
        "sentiment": "string",
        "bias": "double",
        "weights": "array<double>",
    },
}


class Dataset:
    """Provides access to the input tables in a folder. Nothing is cached between calls."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        reader = self.spark.read.schema(schemas.to_ddl(INPUT_TABLES[name]))
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def line_files(self, name: str, compression: str = "none") -> str:
        """Export a table of JSON lines verbatim to text files and return the output folder."""
        path = f"{create_scratch_folder(self.spark, name)}/files"
        self.table(name).select("json_line").write.text(path, compression=compression)
        return path

    def silver(
        self,
        columns: Iterable[str] = VERSIONED_COLUMNS,
        source: str = "raw_reviews",
        keys_first: bool = False,
    ) -> DataFrame:
        """Build the silver layer from the review dump or another table of raw reviews."""
        return silver_reviews(self.table(source), ADMISSION, columns, keys_first)

    def labels(self) -> DataFrame:
        """Return the product labels from the catalog dump."""
        return products.prepare_metadata(self.table("raw_products"))

    def base(self, keys_first: bool = False) -> DataFrame:
        """Build the base layer. ``keys_first`` reduces shuffling when the caller writes the full result."""
        silver_df = self.silver(keys_first=keys_first)
        return products.base_reviews(
            silver_df, self.labels(), self._parent_keys(), self._labels_fit()
        )

    def labelled_after(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Compute ``transform(self.base())``, deferring the label join until after the transform.

        The join then runs on fewer or narrower rows. ``transform`` must preserve the parent key
        and only pass labels through.
        """
        transformed_df = transform(products.with_default_labels(self.silver()))
        return products.relabel(
            transformed_df, self.labels(), self._parent_keys(), self._labels_fit()
        )

    def texts(self, *extra_cols: str, source: str = "raw_reviews") -> DataFrame:
        """Return the key, text and ``extra_cols`` of each silver review."""
        return self.silver((*REVIEW_KEY, TEXT_COLUMN, *extra_cols), source)

    def lexicon(self) -> Lexicon:
        """Build a lexicon from the lemma dictionary and stop words."""
        return Lexicon(self.table("lemma_forms"), self.table("stop_words"))

    def terms(self, *extra_cols: str) -> DataFrame:
        """Return the key, terms and ``extra_cols`` of each silver review that has terms."""
        return extract_review_terms(self.texts(*extra_cols), self.lexicon()).drop(
            TEXT_COLUMN
        )

    def stored_terms(self, *extra_cols: str) -> DataFrame:
        """Materialize :meth:`terms` into evenly sized files for repeated reads.

        Deduplication has already partitioned the reviews by key, so their text is not shuffled again.
        """
        return materialize(self.terms(*extra_cols), "terms")

    def encoder(self) -> WordEncoder:
        """Load the pretrained word encoder, inferring the embedding dimension from the first row."""
        embeddings_df = self.table("encoder_words")
        first_row = embeddings_df.first()
        return WordEncoder(
            embeddings_df, len(first_row.embedding) if first_row else DEFAULT_DIMENSIONS
        )

    def sentiment_model(self) -> LinearSentiment:
        """Load the pretrained sentiment classifier and its encoder."""
        return LinearSentiment(self.encoder(), self.table("sentiment_weights"))

    def enrichment(self) -> Enrichment:
        """Build an enrichment config from this dataset's lexicon and sentiment model."""
        return Enrichment(self.lexicon(), self.sentiment_model())

    def _labels_fit(self) -> bool:
        """Check if the labels can be broadcast. Their size before deduplication is a shuffle-free upper bound."""
        return fits_broadcast(products.extract_labels(self.table("raw_products")))

    def _parent_keys(self) -> DataFrame:
        """Return parent keys for skew detection. Raw reviews reveal silver's hot keys without a shuffle."""
        return self.table("raw_reviews").select(
            F.trim("parent_asin").alias("parent_asin")
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with unique database names. Its files are deleted when the session ends."""
    return Warehouse(
        spark,
        create_scratch_folder(spark, "warehouse"),
        prefix=f"scratch_{uuid4().hex[:12]}_",
    )
