"""Clustering of ISBNs that belong to the same work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lower, when

from shelfwash.functions.isbn import normalize_isbn, to_isbn13
from shelfwash.operators.components import with_components
from shelfwash.operators.joins import with_group_totals
from shelfwash.workspace import materialize


def edition_clusters(books: DataFrame) -> DataFrame:
    """Assign each cleaned ISBN to a work using connected components.

    Two ISBNs are linked if they share an ISBN-13, or a title and author (case-insensitive).
    """
    title, author = col("title"), col("author")
    isbn13_key = when(col("isbn13").isNotNull(), array("isbn13"))
    title_author_key = when(
        (title != "") & (author != ""), array(lower(title), lower(author))
    )
    keyed_books = materialize(
        books.filter(col("isbn").isNotNull())
        .withColumn("code", normalize_isbn(col("isbn")))
        .withColumn("isbn13", to_isbn13(col("code")))
        .select("isbn", array(isbn13_key, title_author_key).alias("traits"))
    )
    edges = keyed_books.select("isbn", explode("traits").alias("trait")).dropna()
    components = with_components(
        keyed_books.select("isbn").distinct(), edges, "isbn", "trait"
    )
    works = with_group_totals(
        components, "component", work_id=F.min("isbn"), work_isbns=count("*")
    )
    return works.drop("component")
