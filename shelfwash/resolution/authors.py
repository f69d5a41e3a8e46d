"""Entity resolution for author names. `books` arguments are cleaned catalogue rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_replace,
    struct,
    transform,
    trim,
    upper,
    when,
)

from shelfwash.functions.encoding import redecode_if_misread
from shelfwash.functions.names import (
    name_key,
    natural_order,
    abbreviated_name_variants,
    surname_first,
)
from shelfwash.functions.text import empty_to_null
from shelfwash.operators.joins import salted_join, with_group_totals
from shelfwash.operators.skew import HotKeys
from shelfwash.workspace import materialize


def author_name_variants(books: DataFrame) -> DataFrame:
    """Map spellings that differ only in case, spacing or punctuation to the most frequent one."""
    normalized_name = trim(regexp_replace(lower("author"), r'[\s."\\]+', " "))
    spellings = materialize(
        _count_author_spellings(books).withColumn("name_key", normalized_name)
    )
    return with_group_totals(
        spellings,
        "name_key",
        preferred_author=min_by("author", struct(-col("book_rows"), "author")),
        variants=count("*"),
    ).select("author", "name_key", "book_rows", "preferred_author", "variants")


def author_identities(books: DataFrame) -> DataFrame:
    """Resolve each spelling to an `identity`, with its canonical name and `matched_by` rule.

    Spellings match if they are equal after normalizing encoding, accents, case, punctuation and
    `Surname, Given` format (`same_name`). A name that could be a variant of another (initials,
    omitted middle names or reversed word order) is merged only if exactly one candidate shares a
    title with it (`shared_title`). A name that starts or ends with an initial can fall back to the
    only candidate that shares a publisher (`shared_publisher`). Otherwise it is left unmerged
    (`ambiguous`), so `J. Ito` cannot transitively link `Jun Ito` and `Joy Ito`.
    """
    spellings = _count_author_spellings(books).withColumn("shown", col("author"))
    for normalize in (redecode_if_misread, redecode_if_misread, natural_order):
        spellings = spellings.withColumn("shown", normalize(col("shown")))
    spellings = materialize(spellings.withColumn("name", name_key(col("shown"))))

    matches = _match_fuller_names(books, spellings)
    matched_by = coalesce("matched_by", lit("same_name"))
    identity = coalesce("fuller", "name")
    resolved = materialize(
        salted_join(spellings, matches, "name", "left").select(
            *spellings.columns,
            identity.alias("identity"),
            matched_by.alias("matched_by"),
        )
    )
    display_name = col("shown")
    is_single_case = (display_name == upper(display_name)) | (
        display_name == lower(display_name)
    )
    is_abbreviated = col("name") != col("identity")
    sort_key = struct(is_abbreviated, is_single_case, -col("book_rows"), display_name)
    aggregations = {
        "canonical_author": min_by(display_name, sort_key),
        "identity_spellings": count("*"),
        "identity_book_rows": F.sum("book_rows"),
    }
    return with_group_totals(resolved, "identity", **aggregations).select(
        "author", "book_rows", "identity", "matched_by", *aggregations
    )


def resolve_credit_identities(credits: DataFrame) -> DataFrame:
    """Resolve each credit (`credit_id`, `author`, `title`, `publisher`) to an author identity.

    A credit defaults to the identity of its spelling. Several people can share a spelling, so an
    `ambiguous` credit is assigned to the only matching person credited with the same title, if
    there is one (`own_title`). A credit whose author contains no letters gets a null identity.
    """
    named_credits = credits.filter(col("author").rlike(r"\p{L}"))
    person = struct("identity", "canonical_author").alias("person")
    resolved = materialize(
        salted_join(credits, author_identities(named_credits), "author", "left").select(
            "credit_id",
            "author",
            "matched_by",
            person,
            _normalize_for_matching(col("title")).alias("title"),
        )
    )
    is_ambiguous = col("matched_by") == "ambiguous"
    identity = col("person.identity")
    variant_keys = when(is_ambiguous, array(identity)).otherwise(
        _name_variant_keys(identity)
    )
    longer_name_match = when(length(identity) > length("name"), col("person"))
    most_credited = max_by("person", struct("count", identity == col("name")))
    unique_match = when(
        F.min(longer_name_match) == F.max(longer_name_match), F.min(longer_name_match)
    )
    title_matches = (
        resolved.withColumn("name", explode(variant_keys))
        .groupBy("name", "title", "person")
        .count()
        .groupBy("name", "title")
        .agg(
            unique_match.when(count(longer_name_match) == 0, most_credited).alias(
                "claimant"
            )
        )
    )
    keyed_credits = resolved.withColumn("name", when(is_ambiguous, identity))
    resolved_person = coalesce("claimant", "person")
    matched_by_title = when(resolved_person != col("person"), "own_title")
    return salted_join(keyed_credits, title_matches, ["name", "title"], "left").select(
        "credit_id",
        "author",
        *(
            resolved_person[name].alias(name)
            for name in ("identity", "canonical_author")
        ),
        matched_by_title.otherwise(col("matched_by")).alias("matched_by"),
    )


def _count_author_spellings(books: DataFrame) -> DataFrame:
    books_with_author = books.filter(col("author").isNotNull())
    return books_with_author.groupBy("author").agg(count("*").alias("book_rows"))


def _normalize_for_matching(text: Column) -> Column:
    """Normalize a title or publisher to an alphanumeric match key, or null if it is empty."""
    key = name_key(redecode_if_misread(text))
    return empty_to_null(regexp_replace(key, r"[^\p{L}\p{N}]+", ""))


def _name_variant_keys(name: Column) -> Column:
    """Return the match keys for a name: full and abbreviated forms, in both word orders."""
    variants = array_append(abbreviated_name_variants(name), name)
    return array_union(variants, transform(variants, surname_first))


def _match_fuller_names(books: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return `matched_by` and the `fuller` name to merge into, if any, for each variant `name`."""

    def build_feature(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("value"))

    book_features = [
        build_feature(kind, _normalize_for_matching(col(kind)))
        for kind in ("title", "publisher")
    ]
    features = books.select(
        "author", inline(array(build_feature("name", lit("")), *book_features))
    )
    names = with_group_totals(spellings, "name", name_rows=F.sum("book_rows"))
    name_rank = struct(length("name").alias("letters"), "name_rows", "name").alias(
        "standing"
    )
    features = materialize(
        salted_join(features.dropna(), names, HotKeys.find(books, "author"))
        .groupBy("name", name_rank, "kind", "value")
        .count()
    )
    candidates = features.withColumnsRenamed(
        {"standing": "fuller", "count": "fuller_count"}
    )
    candidates = candidates.withColumn("name", explode(_name_variant_keys(col("name"))))
    # `Kim Lee` is sometimes listed as `Lee Kim`, and so shares a title with a different author of
    # that name. Names that differ only in word order are linked only if at least half of a name's
    # rows have titles that occur at least as often under the other name.
    covered_rows = F.sum(when(col("fuller_count") >= col("count"), col("count")))
    is_shorter = col("standing.letters") < col("fuller.letters")
    links = materialize(
        salted_join(candidates, features, ["name", "kind", "value"])
        .filter(col("standing") < col("fuller"))
        .groupBy("name", "standing", "fuller", "kind")
        .agg(
            (is_shorter | (2 * covered_rows >= col("standing.name_rows"))).alias(
                "holds"
            )
        )
        .filter("holds")
        .selectExpr("name", "fuller.name AS fuller", "fuller AS standing", "kind")
    )
    # `A. Cole` may match both `Ada Cole` and `Ada Bea Cole`, which count as one candidate if they
    # also share a title with each other.
    fullest_name = max_by("fuller", "standing")
    next_hop = (
        links.filter("kind = 'title'")
        .groupBy("name")
        .agg(fullest_name)
        .toDF("fuller", "fullest")
    )
    links = salted_join(links, next_hop, "fuller", "left")

    def get_unique_match(kind: str) -> Column:
        candidate = when(col("kind") == kind, coalesce("fullest", "fuller"))
        return when(F.min(candidate) == F.max(candidate), F.min(candidate))

    has_initial = col("name").rlike(r"\A\S | \S\z")
    no_shared_title = ~bool_or(col("kind") == "title")
    title_match = get_unique_match("title")
    publisher_match = when(has_initial & no_shared_title, get_unique_match("publisher"))
    matched_by = (
        when(title_match.isNotNull(), "shared_title")
        .when(publisher_match.isNotNull(), "shared_publisher")
        .otherwise("ambiguous")
    )
    return links.groupBy("name").agg(
        coalesce(title_match, publisher_match).alias("fuller"),
        matched_by.alias("matched_by"),
    )
