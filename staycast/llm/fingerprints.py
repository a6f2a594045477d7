"""Fingerprint documents with invertible Bloom lookup tables, from which the changes between versions can be read.

Each distinct paragraph, a line that is not blank, has a 64-bit digest. That goes into one cell of each of three
tables; a cell keeps the count, the XOR of the digests and the XOR of their checksums. Subtracting two sketches cancels
the shared paragraphs. A cell left with a single digest reveals it, and taking that out of its other cells reveals
more. Only cells that are not empty are held, so a sketch costs the same at any width.

Everything here is a built-in expression on one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from staycast.llm.expressions import bind, make_struct

N_TABLES = 3
# Cells per table: in a stored fingerprint, which resolves about a dozen changed paragraphs, and in each retry.
WIDTH = 8
RETRY_WIDTHS = tuple(WIDTH * 8**retry for retry in range(1, 13))
PEELING_STEPS = 24

_CELL_FIELDS = ("place", "count", "digest", "check")


def sketch_text(text: Column) -> Column:
    """A struct of the paragraph `digests` of a whole text and their `cells`. A null text has no paragraphs."""
    lines = split(coalesce(text.cast("string"), lit("")), "\n")
    paragraphs = array_remove(
        transform(lines, lambda line: btrim(line, lit(" \t\r"))), ""
    )
    digests = array_distinct(
        transform(paragraphs, lambda paragraph: xxhash64(paragraph))
    )
    return bind(
        digests,
        lambda own: make_struct(
            digests=own, cells=_merged(_digests_to_cells(own, 1, lit(WIDTH)))
        ),
    )


def as_fingerprint(sketch: Column) -> Column:
    """The sketch as text of bounded length: the number of paragraphs, then `place:count:digest:check` in hex."""
    cells = transform(
        sketch["cells"],
        lambda cell: concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS)),
    )
    return concat_ws(" ", size(sketch["digests"]).cast("string"), cells)


def compare_fingerprints(old: Column, new: Column) -> Column:
    """What `reconcile` gives, from two stored fingerprints alone; null if they differ too much to be peeled."""

    def cells(fingerprint: Column) -> Column:
        fields = transform(
            regexp_extract_all(fingerprint, lit(" (\\S+)")),
            lambda cell: split(cell, ":"),
        )
        return transform(
            fields,
            lambda cell: _cell(
                *(conv(cell[at], 16, -10) for at in range(len(_CELL_FIELDS)))
            ),
        )

    n_old = substring_index(old, " ", 1).cast("int")
    return _with_similarity(_peel(_subtract(cells(old), cells(new)), lit(WIDTH)), n_old)


def reconcile(old: Column, new: Column) -> Column:
    """The digests `removed` from and `added` to the sketch `old` by the sketch `new`, and their `likeness`.

    Where peeling gets stuck, both are sketched again eight times as wide; `width` tells where it went through.
    Likeness is the share of all their paragraphs that both have, and 1 if neither has any. Select the sketches first
    and pass them by name, as each is used many times.
    """

    def retry(found: Column, width: Column) -> Column:
        entries = concat(
            _digests_to_cells(old["digests"], 1, width),
            _digests_to_cells(new["digests"], -1, width),
        )
        return coalesce(found, _peel(_merged(entries), width))

    first_try = _peel(_subtract(old["cells"], new["cells"]), lit(WIDTH))
    return _with_similarity(
        aggregate(lit(list(RETRY_WIDTHS)), first_try, retry), size(old["digests"])
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """`doc_id` and `fingerprint`. Texts with the same set of paragraphs have the same one.

    Null, empty and blank texts have the fingerprint `0`; long texts are read whole. Every input row gives one row,
    also if it is repeated or has no id, and columns other than `doc_id` and `text` are ignored.
    """
    return docs.select(
        "doc_id", bind(sketch_text(col("text")), as_fingerprint).alias("fingerprint")
    )


def compare_versions(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Per `doc_id` in either snapshot of a corpus, the fields of `reconcile`. Sketches are shuffled, not texts.

    A document that one snapshot lacks is empty there. Repeated rows count once, and rows without an id match nothing.
    """
    old, new = (
        docs.select("doc_id", sketch_text(col("text")).alias(name)).distinct()
        for docs, name in ((old_docs, "old"), (new_docs, "new"))
    )
    versions = old.join(new, "doc_id", "full").withColumns(
        {name: coalesce(name, sketch_text(lit(""))) for name in ("old", "new")}
    )
    changes = versions.select(
        "doc_id", reconcile(col("old"), col("new")).alias("changes")
    )
    return changes.select("doc_id", "changes.*")


def _cell(*values: Column) -> Column:
    return make_struct(
        **{
            name: value.cast("bigint")
            for name, value in zip(_CELL_FIELDS, values, strict=True)
        }
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(digest).bitwiseAND(2**32 - 1)


def _digests_to_cells(digests: Column, count: int, width: Column) -> Column:
    """One cell per digest and table."""

    def cells(digest: Column) -> Column:
        places = (
            pmod(xxhash64(digest, lit(table)), width) + table * width
            for table in range(N_TABLES)
        )
        return array(
            *(_cell(place, lit(count), digest, _checksum(digest)) for place in places)
        )

    return flatten(transform(digests, cells))


def _subtract(cells: Column, others: Column) -> Column:
    negated = transform(
        others,
        lambda cell: _cell(
            cell["place"], -cell["count"], cell["digest"], cell["check"]
        ),
    )
    return _merged(concat(cells, negated))


def _merged(cells: Column) -> Column:
    """The cells of each place added up, in order of place and without the empty ones."""

    def add(total: Column, cell: Column) -> Column:
        xors = (total[name].bitwiseXOR(cell[name]) for name in ("digest", "check"))
        return _cell(cell["place"], total["count"] + cell["count"], *xors)

    def add_runs(ordered: Column) -> Column:
        def starts_run(at: Column) -> Column:
            return ~get(ordered, at)["place"].eqNullSafe(get(ordered, at - 1)["place"])

        def total(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(ordered, start + 2, end - start - 1), ordered[start], add
            )

        return bind(
            F.filter(sequence(lit(0), size(ordered)), starts_run),
            lambda edges: transform(
                F.slice(edges, 2, size(edges)), lambda end, run: total(edges[run], end)
            ),
        )

    return F.filter(
        bind(sort_array(cells), add_runs),
        lambda cell: (cell["digest"] != 0) | (cell["count"] != 0),
    )


def _peel(difference: Column, width: Column) -> Column:
    """The digests that make up `difference`, or null if cells are left that cannot be resolved."""

    def revealed(cells: Column, count: int) -> Column:
        single = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["check"] == _checksum(cell["digest"])),
        )
        return array_distinct(single["digest"])

    def take_out(state: Column, found: Column) -> Column:
        undone = concat(
            state["cells"],
            _digests_to_cells(found["removed"], -1, width),
            _digests_to_cells(found["added"], 1, width),
        )
        so_far = {
            side: concat(state[side], found[side]) for side in ("removed", "added")
        }
        return when(
            size(found["removed"]) + size(found["added"]) > 0,
            make_struct(cells=_merged(undone), **so_far),
        )

    def step(state: Column, _: Column) -> Column:
        found = make_struct(
            removed=revealed(state["cells"], 1), added=revealed(state["cells"], -1)
        )
        return when(
            array_size(state["cells"]) > 0,
            bind(found, lambda own: take_out(state, own)),
        ).otherwise(state)

    def finish(state: Column) -> Column:
        sides = {side: sort_array(state[side]) for side in ("removed", "added")}
        return when(
            array_size(state["cells"]) == 0,
            make_struct(**sides, width=width.cast("bigint")),
        )

    nothing = array().cast("array<bigint>")
    start = make_struct(cells=difference, removed=nothing, added=nothing)
    return aggregate(array_repeat(lit(0), PEELING_STEPS), start, step, finish)


def _with_similarity(changes: Column, n_old: Column) -> Column:
    def extended(own: Column) -> Column:
        shared = n_old - size(own["removed"])
        either = n_old + size(own["added"])
        return own.withField("likeness", coalesce(try_divide(shared, either), lit(1.0)))

    return bind(changes, extended)
