"""Feature encoders: release years and title ages, category codebooks, one-hot vectors,
time categories and genre decoding.

Vocabularies stay distributed DataFrames: the index is a global ordinal over
the distinct values, the vocabulary size is a one-row scalar, and vectors are
built per row with ``transform(sequence(...))`` instead of joining a K x K
codebook onto the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.ordering import attach_scalars, with_row_ordinal

# Three-letter English month abbreviations, as written in 'DD-Mon-YYYY' dates.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
STANDARD_DATE = r"^[0-9]{2}-(" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{4}\z"

AS_OF_YEAR = 2016
UNKNOWN_YEAR = 1900


def title_ages(titles: DataFrame, as_of_year: int = AS_OF_YEAR, sentinel: int | None = UNKNOWN_YEAR) -> DataFrame:
    """(item_id, release_year, age) for titles whose release date holds a usable year."""
    years = titles.select("item_id", C.release_year("release_date").alias("release_year"))
    return years.where(C.known_year("release_year", sentinel)).select(
        "item_id", "release_year", (F.lit(as_of_year) - F.col("release_year")).cast("int").alias("age")
    )


def release_date_outcome(release_date: str | Column) -> Column:
    """How a release date parses: null, empty, no_year, sentinel, standard or other_year."""
    d = C.col(release_date)
    year = C.release_year(d)
    return (
        F.when(d.isNull(), "null")
        .when(d == "", "empty")
        .when(year.isNull(), "no_year")
        .when(year == UNKNOWN_YEAR, "sentinel")
        .when(d.rlike(STANDARD_DATE), "standard")
        .otherwise("other_year")
    )


def category_index(df: DataFrame, column: str, idx: str = "idx") -> DataFrame:
    """Distinct non-null values of ``column`` numbered from 0 in code-point order."""
    vocab = df.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = with_row_ordinal(vocab, [column], "__pos")
    return ranked.select(column, (F.col("__pos") - 1).cast("int").alias(idx))


def one_hot(idx: str | Column, size: str | Column) -> Column:
    """Array of ``size`` integers with 1 at ``idx``; all zeros when ``idx`` is null."""
    i = C.col(idx)
    k = C.col(size)
    slots = F.transform(F.sequence(F.lit(0), k - 1), lambda j: F.coalesce((j == i).cast("int"), F.lit(0)))
    return F.when(k > 0, slots).otherwise(F.array().cast("array<int>"))


def one_hot_codebook(df: DataFrame, column: str) -> DataFrame:
    """(value, idx, vec): the full K-slot one-hot code of every distinct value."""
    index = category_index(df, column)
    size = index.agg(F.count(F.lit(1)).alias("__k"))
    coded = attach_scalars(index, size)
    return coded.select(column, "idx", one_hot("idx", "__k").alias("vec"))


def one_hot_encode(df: DataFrame, column: str, idx: str, vec: str) -> DataFrame:
    """Attach each row's category index and K-slot vector (null category: null index, zeros).

    Only the index (K rows) is joined to the data; the vector is computed per
    row, so no K x K codebook is ever shuffled or broadcast.
    """
    index = category_index(df, column, "__idx")
    size = index.agg(F.count(F.lit(1)).alias("__k"))
    joined = df.join(index, on=df[column].eqNullSafe(index[column]), how="left").drop(index[column])
    out = attach_scalars(joined, size)
    return out.withColumn(idx, F.col("__idx")).withColumn(vec, one_hot("__idx", "__k")).drop("__idx", "__k")


def time_categories(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add rated_at (UTC wall clock), hour, iso_weekday and day_part from Unix seconds."""
    t = F.col(ts)
    return (
        df.withColumn("rated_at", C.epoch_to_utc(t))
        .withColumn("hour", F.hour("rated_at").cast("int"))
        .withColumn("iso_weekday", (F.weekday("rated_at") + 1).cast("int"))
        .withColumn("day_part", C.day_part("hour"))
    )


def title_genre_pairs(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """(item_id, genre_id, genre) for every flag set to 1 at a position that names a genre."""
    flags = titles.select("item_id", F.posexplode("genre_flags").alias("genre_id", "flag"))
    on = flags.where(F.col("flag") == 1).select("item_id", F.col("genre_id").cast("int").alias("genre_id"))
    return on.join(genres.select(F.col("genre_id").cast("int"), "genre"), "genre_id").select(
        "item_id", "genre_id", "genre"
    )
