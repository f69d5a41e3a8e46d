"""Book, author and publisher reports. `books` and `users` are the dimension tables."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfwash.functions.numbers import VALID_YEAR_RANGE, floor_to_ten
from shelfwash.functions.scores import SCORE_RANGE, score
from shelfwash.graph.links import book_audiences, reading_links
from shelfwash.operators.joins import salted_join
from shelfwash.operators.picks import top_overall, top_per_group
from shelfwash.operators.running import (
    running_count,
    running_sum,
    with_global_running_aggregates,
)
from shelfwash.operators.skew import HotKeys
from shelfwash.workspace import materialize


def book_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute counts, mean, exact median and standard deviation for each rated ISBN.

    Scores take only ten values, so each book's ratings are pre-aggregated into a histogram before
    the shuffle, and the statistics are derived from it. Only the distinct reader count needs to
    shuffle (isbn, user_id) pairs.
    """
    score_values = range(SCORE_RANGE[0], SCORE_RANGE[1] + 1)
    rating = col("book_rating")
    by_book = ratings.filter(col("isbn").isNotNull()).groupBy("isbn")
    book_counts = by_book.agg(
        F.count("*").alias("ratings"),
        count_if(rating == 0).alias("unscored"),
        F.count(score()).alias("scores"),
        *(count_if(rating == value).alias(f"given_{value}") for value in score_values),
    ).join(by_book.agg(count_distinct("user_id").alias("readers")), "isbn")
    score_count = col("scores")
    histogram = {value: col(f"given_{value}") for value in score_values}
    mean = try_divide(
        sum(value * freq for value, freq in histogram.items()), score_count
    )
    sum_sq = sum(
        (value - col("mean_score")) ** 2 * freq for value, freq in histogram.items()
    )
    return book_counts.withColumn("mean_score", mean).select(
        "isbn",
        "ratings",
        "readers",
        "unscored",
        "scores",
        "mean_score",
        _median_from_histogram(histogram, score_count).alias("median_score"),
        when(score_count > 1, sqrt(sum_sq / (score_count - 1))).alias("stddev_score"),
    )


def _median_from_histogram(histogram: dict[int, Column], total: Column) -> Column:
    """Return the median of a histogram with keys in ascending order, or null if it has no counts."""
    cum_counts = dict(zip(histogram, accumulate(histogram.values())))
    lower = coalesce(
        *(when(2 * count >= total, value) for value, count in cum_counts.items())
    )
    upper = coalesce(
        *(when(2 * count > total, value) for value, count in cum_counts.items())
    )
    return (lower + upper) / 2


def top_rated_books(
    ratings: DataFrame, books: DataFrame, count: int = 100, prior_weight: int = 10
) -> DataFrame:
    """Return the top catalogue books by Bayesian average score.

    Each book's mean is smoothed with `prior_weight` pseudo-observations at the global mean.
    """
    scored = ratings.select("isbn", score().alias("score")).filter(
        col("score").isNotNull()
    )
    global_mean = scored.agg(avg("score")).scalar()
    score_sum = col("total")
    score_count = col("scores")
    bayesian_avg = (score_sum + prior_weight * global_mean) / (
        score_count + prior_weight
    )
    book_scores = (
        scored.groupBy("isbn")
        .agg(F.count("*").alias("scores"), F.sum("score").alias("total"))
        .join(books, "isbn")
        .select(
            "isbn",
            "title",
            "author",
            "scores",
            (score_sum / score_count).alias("mean_score"),
            bayesian_avg.alias("weighted_score"),
        )
    )
    return top_overall(book_scores, [-col("weighted_score"), "isbn"], count)


def top_books_per_country(
    ratings: DataFrame, books: DataFrame, users: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top catalogue books in each country by distinct reader count."""
    user_countries = users.select("user_id", "country")
    reader_counts = (
        salted_join(
            reading_links(ratings), user_countries, HotKeys.find(ratings, "user_id")
        )
        .groupBy("country", "isbn")
        .agg(F.count("*").alias("readers"))
    )
    # Each book now has at most one row per country, so this join cannot be skewed.
    with_titles = reader_counts.join(books.select("isbn", "title"), "isbn")
    ranked = top_per_group(with_titles, ["country"], [desc("readers"), "isbn"], count)
    return ranked.select("country", "position", "isbn", "title", "readers")


def author_rating_stats(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Compute each author's book, rating and reader counts, mean score and most rated book."""
    book_authors = materialize(
        books.select("isbn", "author").filter(col("author").isNotNull())
    )
    book_stats = ratings.groupBy("isbn").agg(
        F.count("*").alias("ratings"),
        F.count(score()).alias("scores"),
        F.sum(score()).alias("total"),
    )
    top_book_sort_key = when(col("ratings") > 0, struct(-col("ratings"), "isbn"))
    author_stats = (
        book_authors.join(book_stats, "isbn", "left")
        .groupBy("author")
        .agg(
            F.count("*").alias("books"),
            F.count("ratings").alias("rated_books"),
            zeroifnull(F.sum("ratings")).alias("ratings"),
            try_divide(F.sum("total"), F.sum("scores")).alias("mean_score"),
            F.min(top_book_sort_key)["isbn"].alias("top_isbn"),
        )
    )
    reader_counts = (
        salted_join(ratings.select("user_id", "isbn").dropna(), book_authors, "isbn")
        .groupBy("author")
        .agg(count_distinct("user_id").alias("readers"))
    )
    return (
        author_stats.join(reader_counts, "author", "left")
        .fillna({"readers": 0})
        .select(
            "author",
            "books",
            "rated_books",
            "ratings",
            "readers",
            "mean_score",
            "top_isbn",
        )
    )


def publisher_decade_share(books: DataFrame) -> DataFrame:
    """Compute each publisher's book count, share and rank per decade, and change from the previous.

    Publishers with equal counts share a rank, so the ranking window only covers a decade's distinct
    counts. For n books there are fewer than sqrt(2n) of these.
    """
    publisher_counts = materialize(
        books.filter(
            col("publisher").isNotNull() & col("year").between(*VALID_YEAR_RANGE)
        )
        .groupBy("publisher", floor_to_ten(col("year")).alias("decade"))
        .agg(F.count("*").alias("books"))
    )
    decade_window = Window.partitionBy("decade")
    count = col("books")
    publishers = col("publishers")
    num_ranked_higher = (
        F.sum(publishers).over(decade_window.orderBy(count.desc())) - publishers
    )
    rankings = (
        publisher_counts.groupBy("decade", "books")
        .agg(F.count("*").alias("publishers"))
        .withColumn("share", count / F.sum(count * publishers).over(decade_window))
        .withColumn("decade_rank", (num_ranked_higher + 1).cast("int"))
    )
    prev_decade_window = (
        Window.partitionBy("publisher").orderBy("decade").rangeBetween(-10, -10)
    )
    change = count - zeroifnull(F.sum(count).over(prev_decade_window))
    return salted_join(publisher_counts, rankings, ["decade", "books"]).select(
        "publisher",
        "decade",
        "books",
        "share",
        "decade_rank",
        change.alias("books_change"),
    )


def popularity_long_tail(ratings: DataFrame) -> DataFrame:
    """Rank all rated books by reader count, with their cumulative share of reader-book pairs."""
    reader_counts = materialize(book_audiences(reading_links(ratings)))
    ranked = with_global_running_aggregates(
        reader_counts,
        [desc("readers"), "isbn"],
        position=running_count(),
        running_readers=running_sum(col("readers")),
    )
    total_reads = reader_counts.agg(F.sum("readers")).scalar()
    return ranked.withColumn("running_share", col("running_readers") / total_reads)
