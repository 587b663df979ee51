"""Fingerprints of documents that subtract: what remains tells which paragraphs differ.

A fingerprint is an invertible Bloom lookup table.  Every paragraph's digest is
added to three cells; a cell keeps a count and XORs.  Taking one version's cells
from another's leaves the digests that only one of them has.  A cell with a single
digest gives it away, which frees further cells.

A fingerprint holds several such tables.  The first has half of all digests, the next
half of the rest, and so on, so that each is twice as large for its share of the text as
the one before.  Digests without a cell of their own are listed too.  So a fingerprint can
be read out whole, and two that differ in more than their tables can tell are compared
digest by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A paragraph is a line; long lines are cut at the end of a sentence after 160 characters, or after 320.
PARAGRAPH = r"[^\n]{1,160}[^.\n]{0,160}\.?"
# Tables in a fingerprint, and cells in each of a table's three parts.
TABLES = 16
WIDTH = 16
# Times that single digests are taken out of all cells.
ROUNDS = 10


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def _table_of(digest: Column) -> Column:
    """Number of the table that holds a digest: the zeros at the end of its upper half."""
    upper = F.shiftrightunsigned(digest, 32).bitwiseOR(F.lit(1 << (TABLES - 1)))
    return F.bit_count(upper.bitwiseAND(-upper) - 1)


def _place(digest: Column, part: int) -> Column:
    """Where a digest goes in one part of its table; each part goes by other bits of it."""
    return F.shiftrightunsigned(digest, 8 * part).bitwiseAND(F.lit(WIDTH - 1)).cast("int") + part * WIDTH


def _check(digest: Column) -> Column:
    return F.hash(digest)


def fingerprint(digests: Column) -> Column:
    """The fingerprint of ``digests``: ``place:count:digests:checks`` of each used cell, the last two as XORs.

    A digest that shares all its cells follows as ``:1:digest``.
    """

    def cells(own: Column, table: Column, p: int) -> Column:
        # Digests are told apart by the bits that give their place, which is cheaper than the place itself.
        bits = lambda d: d.bitwiseAND(F.lit((WIDTH - 1) << 8 * p))
        used = F.sort_array(F.array_distinct(F.transform(own, bits)))
        return F.transform(used, lambda at: _let(F.filter(own, lambda d: bits(d) == at), lambda held: F.struct(F.concat_ws(
            ":", (table * 3 * WIDTH + _place(at, p)).cast("string"), F.size(held).cast("string"),
            F.aggregate(held, F.lit(0).cast("long"), lambda x, d: x.bitwiseXOR(d)).cast("string"),
            F.aggregate(held, F.lit(0), lambda x, d: x.bitwiseXOR(_check(d))).cast("string")).alias("printed"),
            F.when(F.size(held) == 1, held[0]).alias("alone"))))

    def listed(own: Column, found: Column) -> Column:
        return F.transform(F.sort_array(F.array_except(own, found.alone)), lambda d: F.concat(F.lit(":1:"), d.cast("string")))

    def tables(every: Column) -> Column:
        placed = F.transform(every, lambda d: F.struct(_table_of(d).alias("table"), d.alias("digest")))
        return _let(placed, lambda all_: F.transform(F.sort_array(F.array_distinct(all_.table)), lambda t: F.struct(
            t.alias("table"), F.filter(all_, lambda d: d.table == t).digest.alias("own"))))

    # Bound first: an expression inside a lambda would run again for every table.
    return F.array_join(F.flatten(F.transform(_let(digests, tables), lambda t: _let(t.own, lambda own: _let(
        F.concat(*[cells(own, t.table, p) for p in range(3)]), lambda found: F.concat(found.printed, listed(own, found)))))), " ")


def held_digests(printed: Column) -> Column:
    """All digests of a printed fingerprint."""
    alone = F.filter(F.split(printed, " "), lambda c: F.split_part(c, F.lit(":"), F.lit(2)) == "1")
    return F.array_distinct(F.transform(alone, lambda c: F.split_part(c, F.lit(":"), F.lit(3)).cast("long")))


def _cells(printed: Column) -> Column:
    """The cells of a printed fingerprint: a map from place to count and XORs."""
    used = F.filter(F.split(printed, " "), lambda c: (c != "") & ~c.startswith(":"))
    return F.map_from_entries(F.transform(used, lambda c: _let(F.split(c, ":"), lambda f: F.struct(
        f[0].cast("int").alias("at"), F.struct(f[1].cast("int").alias("n"), f[2].cast("long").alias("key"), f[3].cast("int").alias("check")).alias("cell")))))


def _subtract(a: Column, b: Column) -> Column:
    """Cells that are left when those of ``b`` are taken from those of ``a``."""
    part = lambda cell, name: F.coalesce(cell[name], F.lit(0))
    left = F.map_zip_with(a, b, lambda _, x, y: F.struct(
        (part(x, "n") - part(y, "n")).alias("n"), part(x, "key").bitwiseXOR(part(y, "key")).alias("key"),
        part(x, "check").bitwiseXOR(part(y, "check")).alias("check")))
    return _used(F.transform(F.map_entries(left), lambda e: F.struct(
        e.key.alias("at"), e.value.n.alias("n"), e.value.key.alias("key"), e.value.check.alias("check"))))


def _used(cells: Column) -> Column:
    return F.filter(cells, lambda c: (c.n != 0) | (c.key != 0) | (c.check != 0))


def _peel(cells: Column) -> Column:
    """``digests`` that come out of subtracted cells, and the ``cells`` that still hold several."""

    def places(digest: Column) -> Column:
        return F.array(*[_table_of(digest) * 3 * WIDTH + _place(digest, p) for p in range(3)])

    def freed(state: Column, _: Column) -> Column:
        alone = F.filter(state.cells, lambda c: (F.abs(c.n) == 1) & (_check(c.key) == c.check))
        singles = F.array_distinct(F.transform(alone, lambda c: F.struct(
            c.n.alias("n"), c.key.alias("key"), c.check.alias("check"), places(c.key).alias("places"))))
        without = lambda cell, s: F.struct(cell.at.alias("at"), (cell.n - s.n).alias("n"), cell.key.bitwiseXOR(s.key).alias("key"),
                                           cell.check.bitwiseXOR(s.check).alias("check"))
        return _let(singles, lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            _used(F.transform(state.cells, lambda cell: F.aggregate(
                F.filter(found, lambda s: F.array_contains(s.places, cell.at)), cell, without))).alias("cells"),
            F.concat(state.digests, found.key).alias("digests"))))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("digests"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, freed)


def _apart(a: Column, b: Column, a_cells: Column, b_cells: Column) -> Column:
    """Digests that only one of two printed fingerprints has."""
    peeled = _let(_peel(_subtract(a_cells, b_cells)), lambda end: F.when(F.size(end.cells) == 0, end.digests))
    read_out = _let(F.struct(held_digests(a).alias("a"), held_digests(b).alias("b")), lambda both: F.concat(
        F.array_except(both.a, both.b), F.array_except(both.b, both.a)))
    return F.coalesce(peeled, read_out)


def differing(a: Column, b: Column) -> Column:
    """What two printed fingerprints tell apart: ``digests`` that only one has, and how many there are (``apart``)."""
    return _let(_apart(a, b, _cells(a), _cells(b)), lambda found: F.struct(found.alias("digests"), F.size(found).alias("apart")))


def likeness(a: Column, b: Column) -> Column:
    """Shared paragraphs among all paragraphs of two printed fingerprints (0 to 1); 1 if they are equal."""
    # Every digest is in three cells.
    held = lambda cells: F.aggregate(F.map_values(cells), F.lit(0), lambda n, c: n + c.n) / 3
    counts = lambda both: F.struct((held(both.a) + held(both.b)).alias("all"), F.size(_apart(a, b, both.a, both.b)).alias("apart"))
    ratio = _let(_let(F.struct(_cells(a).alias("a"), _cells(b).alias("b")), counts), lambda s: (s["all"] - s.apart) / (s["all"] + s.apart))
    return F.when(a == b, 1.0).otherwise(ratio)


def compare_versions(docs: DataFrame, versions: dict[str, str], text_col: str = "text") -> DataFrame:
    """Add fingerprints, and the likeness of each version's to that of ``text_col``.

    ``versions`` names the text columns to compare with and the columns that get
    the likeness.  Added are ``fingerprint``, ``<version>_fingerprint`` and those
    columns; columns of these names are replaced.  Null texts count as empty.
    Texts with the same set of paragraphs have the same fingerprint.  The likeness
    is exact, and can be worked out again from the fingerprints alone.
    """
    printed = {text_col: "fingerprint"} | {c: f"{c}_fingerprint" for c in versions}
    hashed = docs.withColumns({f"_digests_{c}": paragraph_digests(F.col(c)) for c in printed})
    return (
        hashed.withColumns({name: fingerprint(F.col(f"_digests_{c}")) for c, name in printed.items()})
        .withColumns({name: likeness(F.col("fingerprint"), F.col(printed[c])) for c, name in versions.items()})
        .drop(*[f"_digests_{c}" for c in printed])
    )
