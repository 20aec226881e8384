"""License notice detection by diagonal voting.

Every n-gram of ``k`` words in a document is hashed and joined to its occurrences in the templates.
Each match votes for a diagonal: its position in the document minus its offset in the template.
An exact copy puts all its votes on one diagonal, and an inserted or deleted word shifts the rest
to an adjacent one. Nearby diagonals are therefore merged into a candidate span, which is verified
by counting the words that match the template in order.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tillroll.llm.frames import pack_input, unpack_input
from tillroll.llm.license_texts import NOTICES, PHRASES, Template
from tillroll.llm.words import word_count
from tillroll.operators.joins import join_lookup
from tillroll.session import create_literal_df

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
_DOCUMENT_KEY = ["id", "text_hash"]
_TEMPLATE_COLUMNS = ["template", "label", "exact", "length"]

# Shorter templates are names and must match exactly: one changed word can mean another license.
_MIN_NOTICE_WORDS = 10


def _split_words(text: Column) -> Column:
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Return each template ``gram`` and its ``offset``; a template under ``k`` words yields one."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_literal_df(
        spark, rows, "template int, label string, text string, exact boolean"
    )
    width = least(lit(k), "length")
    return (
        templates_df.withColumn("words", _split_words(col("text")))
        .withColumn("length", size("words"))
        .withColumn("offset", explode(sequence(lit(0), col("length") - width)))
        .select(
            *_TEMPLATE_COLUMNS,
            "offset",
            F.slice("words", col("offset") + 1, width).alias("gram"),
        )
        .withColumn("hash", xxhash64(*[get("gram", i) for i in range(k)]))
    )


def _match_ngrams(docs: DataFrame, templates: Sequence[Template], k: int) -> DataFrame:
    """Find every word position (``place``) in a document that matches a template n-gram."""
    ngrams_df = _template_ngrams(docs.sparkSession, templates, k)
    widths = sorted(ngrams_df.agg(collect_set(size("gram"))).first()[0])
    if 0 in widths:
        raise ValueError("every template needs at least one word")
    ngram = [get("words", col("place") + i) for i in range(k)]
    # explode_outer avoids an emptiness filter that would evaluate each array twice.
    doc_ngrams = (
        docs.select(*_DOCUMENT_KEY, _split_words(col("text")).alias("words"))
        .withColumn("place", explode_outer(sequence(lit(0), size("words"))))
        .select(
            *_DOCUMENT_KEY,
            "place",
            *[word.alias(f"w{i}") for i, word in enumerate(ngram)],
        )
    )
    ngram = [col(f"w{i}") for i in range(k)]
    hashes = array(*[xxhash64(*ngram[:width]) for width in widths])
    # Safe to broadcast: the n-gram count depends on the templates, not on the corpus size.
    joined = doc_ngrams.withColumn("hash", explode_outer(hashes)).join(
        broadcast(ngrams_df), "hash"
    )
    return joined.filter(F.slice(array(*ngram), 1, size("gram")) == col("gram"))


def _required_score(min_score: float) -> Column:
    return when(col("exact") | (col("length") < _MIN_NOTICE_WORDS), 1.0).otherwise(
        min_score
    )


def _find_candidates(matches: DataFrame, min_score: float) -> DataFrame:
    """Merge nearby diagonals into candidates, with ``votes`` sorted by document position."""
    diagonal = (col("place") - col("offset")).alias("diagonal")
    vote = struct("place", "offset", size("gram").alias("width"))
    votes = matches.groupBy(*_DOCUMENT_KEY, *_TEMPLATE_COLUMNS, diagonal).agg(
        collect_set(vote).alias("votes")
    )

    # A wider gap would by itself push the score below the required minimum.
    max_gap = col("length") * (1 / _required_score(min_score) - 1)
    window = Window.partitionBy(*_DOCUMENT_KEY, "template").orderBy("diagonal")
    is_new_candidate = col("diagonal") - lag("diagonal").over(window) > max_gap
    candidates = votes.withColumn("opens", is_new_candidate).withColumn(
        "stretch", count_if("opens").over(window)
    )
    merged = sort_array(flatten(collect_list("votes")))
    return candidates.groupBy(*_DOCUMENT_KEY, *_TEMPLATE_COLUMNS, "stretch").agg(
        merged.alias("votes")
    )


def _align_matches(votes: Column) -> Column:
    """Align votes that advance in both texts; return the ``agreed`` word count and span ``end``."""

    def make_state(n_matched: Column, end: Column, template_end: Column) -> Column:
        return struct(
            n_matched.alias("agreed"),
            end.alias("end"),
            template_end.alias("template_end"),
        )

    def extend(acc: Column, vote: Column) -> Column:
        end = vote["place"] + vote["width"]
        template_end = vote["offset"] + vote["width"]
        gain = least(
            vote["width"], end - acc["end"], template_end - acc["template_end"]
        )
        return when(
            gain > 0, make_state(acc["agreed"] + gain, end, template_end)
        ).otherwise(acc)

    return aggregate(votes, make_state(lit(0), lit(0), lit(0)), extend)


def _verify_spans(candidates: DataFrame, min_score: float) -> DataFrame:
    start = col("votes")[0]["place"]
    end = col("aligned.end")
    span = struct(
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
        "label",
        "exact",
        (col("aligned.agreed") / greatest("length", end - start)).alias("score"),
    )
    aligned = candidates.withColumn("aligned", _align_matches(col("votes")))
    spans = aligned.withColumn("span", span).filter(
        col("span.score") >= _required_score(min_score)
    )
    return spans.select(*_DOCUMENT_KEY, "span")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*PHRASES, *NOTICES),
    k: int = 3,
    min_score: float = 0.7,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the spans of each full text that match a template.

    Each span has a ``start`` and exclusive ``end`` as zero-based word offsets, the template's
    ``label`` and ``exact`` flag, and a ``score``: the matched word count divided by the length of
    the template or the span, whichever is longer. A span must score at least ``min_score``, or 1
    if the template is exact or has fewer than ten words. Spans are sorted by start and may
    overlap. ASCII case and punctuation are ignored.

    Null or empty texts have no words and no spans. IDs are only used to distribute the work: rows
    with null or duplicate IDs, and duplicate rows, each get the spans of their own text. Empty
    input produces empty output.
    """
    if not templates or not 0.5 < min_score <= 1:
        raise ValueError(
            "a scan needs templates, and a min_score above 0.5 and at most 1"
        )
    keyed = pack_input(
        docs,
        id=col(doc_id),
        text_hash=xxhash64(text),
        text=col(text),
        n_words=word_count(text, _WORD),
    )
    spans = _verify_spans(
        _find_candidates(_match_ngrams(keyed, templates, k), min_score), min_score
    )
    licenses = spans.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list("span")).alias("licenses")
    )
    return unpack_input(
        join_lookup(keyed, licenses, _DOCUMENT_KEY, "left"),
        n_words=col("n_words"),
        licenses=coalesce("licenses", array()),
    )
