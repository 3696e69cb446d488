"""Fill-in-the-middle training texts: cut a text at two places and move its middle to the end.

A text is cut between units, here its lines. An indexable skip list over the
units finds both places: its bottom lane has every unit, and each lane above
skips ``FAN_OUT`` nodes of the one below. Every node knows how many units and how
many code points it spans, so a descent that adds up spans reaches a unit's
position in a number of steps that grows with the logarithm of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SENTINELS = "<[PSM]>"
#: Nodes of a lane that one node of the lane above spans.
FAN_OUT = 8


class SkipList:
    """Positions in a sequence of units with known widths."""

    def __init__(self, widths: np.ndarray):
        units = np.ones(len(widths), np.int64)
        self.lanes = [(units, widths)]
        while len(units) > FAN_OUT:
            every = np.arange(0, len(units), FAN_OUT)
            units, widths = np.add.reduceat(units, every), np.add.reduceat(widths, every)
            self.lanes.append((units, widths))

    def position(self, rank: int) -> int:
        """The total width of the first ``rank`` units."""
        node = passed = width = 0
        for units, widths in reversed(self.lanes):
            node *= FAN_OUT
            while node < len(units) and passed + units[node] <= rank:
                passed, width, node = passed + int(units[node]), width + int(widths[node]), node + 1
        return width


def line_widths(text: str) -> np.ndarray:
    """Code points of each line, its line feed included; an empty text has no line."""
    lines = text.split("\n")
    widths = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    widths[-1] -= 1
    return widths if widths[-1] else widths[:-1]


def cut_places(text: Column, first: Column, second: Column) -> Column:
    """A struct of a text's lines ``n``, and the code points before the two cuts ``low`` and ``high``.

    ``first`` and ``second`` are draws, whole numbers from 0 up. Each gives a cut
    after (draw mod n + 1) lines, and the smaller cut comes first.
    """

    @F.arrow_udf("struct<n:long,low:long,high:long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            rows = []
            for text, *ranks in zip(texts, *(d.to_numpy(zero_copy_only=False) for d in draws), strict=True):
                widths = line_widths(text.as_py())
                units = SkipList(widths)
                rows.append((len(widths), *(units.position(r) for r in sorted(int(r) % (len(widths) + 1) for r in ranks))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "low", "high"])

    return cut(text, first, second)


def draw(key: Column, seed: int, number: int) -> Column:
    """The ``number``-th 32-bit draw of a key, the same in every run: eight digits of a SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Add ``output``, the rearranged text, with ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars``.

    The form is ``psm`` (prefix, suffix, middle), for ``suffix_first`` per cent of
    the texts ``spm`` (suffix, prefix, middle), and ``plain`` for texts left as
    they are: all but ``percent`` per cent, empty ones, and those that already
    hold a sentinel. Cuts and forms are drawn from the key, so rows with equal
    keys are drawn alike. A null text counts as empty. Columns of the added
    names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    places = docs.select("*", cut_places(text, draw(F.col(key), seed, 1), draw(F.col(key), seed, 2)).alias("__cut"))
    low, high = F.col("__cut.low").cast("int"), F.col("__cut.high").cast("int")
    plain = (text == "") | text.rlike(_SENTINELS) | (draw(F.col(key), seed, 3) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(F.col(key), seed, 4) % 100 < suffix_first, "spm").otherwise("psm")
    prefix, middle = F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low)
    suffix = F.substring(text, high + 1, F.length(text))
    output = (
        F.when(F.col("__form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("__form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )
    moved = F.col("__form") != "plain"
    added = {
        "n": F.col("__cut.n"),
        "form": F.col("__form"),
        "prefix_chars": F.when(moved, F.col("__cut.low")),
        "middle_chars": F.when(moved, F.col("__cut.high") - F.col("__cut.low")),
        "output": output,
    }
    return places.withColumn("__form", form).withColumns(added).drop("__cut", "__form")


def restore(output: Column, form: Column) -> Column:
    """The original text of an ``output`` and its ``form``."""
    parts = F.split(output, _SENTINELS)
    return (
        F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
        .otherwise(output)
    )


def rearranged_digests(docs: DataFrame) -> DataFrame:
    """Per document: how its text was rearranged, and digests of the result and of the text restored from it."""
    found = fill_in_middle(docs.select("doc_id", "text"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
