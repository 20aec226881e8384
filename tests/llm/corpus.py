"""Sample documents and helpers for testing the corpus operators. All text is synthetic."""

import tracemalloc
from collections.abc import Callable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key size range count node family label value lot block hash words place target kept score"
    " _block _range _lookup_source a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "th er an in on re st ou ed ly ing ble"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    rng = Random(seed)
    parts = syllables.split()
    text = ""
    for _ in range(num_words):
        word = "".join(rng.choices(parts, k=rng.randint(1, 4)))
        word = word.title() if text[-2:-1] in ("", ".") else word
        text += word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0]
    return text.rstrip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "en", source="web"
) -> tuple:
    """Build a row matching the documents schema."""
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    make_document(9001, None),
    make_document(9002, ""),
    make_document(9003, " \t\r\n\x0b\x0c "),
    make_document(9004, "one", lang=None),
    make_document(9005, "ONE", source=None),
    make_document(
        9006, "no\xa0break \x1c \x85 \u2003 \x00 ÉCOLE école \U0001f600 \u212a İ 你好"
    ),
    make_document(9007, "12 34 ### $$$ <b> | 56"),
    make_document(9008, generate_text(9008, 30_000)),
    make_document(9009, "x" * 20_000),
    *[make_document(9010, generate_text(9010, 70))] * 3,
    make_document(9011, generate_text(9011, 60)),
    make_document(9011, generate_text(9012, 60)),
    make_document(-(2**63), generate_text(9013, 55)),
    make_document(None, generate_text(9014, 65)),
    (None, None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in :data:`CONFLICTING_COLUMNS` not already present."""
    return df.select(
        "*", *[lit("x").alias(n) for n in CONFLICTING_COLUMNS if n not in df.columns]
    )


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )


def min_component_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum ID in each node's connected component, or None if all its IDs are None.

    Edges are pairs of indices into ``ids``.
    """
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def measure_peak_memory(func: Callable, *args: object) -> tuple:
    """Call ``func`` and return its result and peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
