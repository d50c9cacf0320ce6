"""What a model takes from a loan: some numeric columns, and one indicator per known value of some text columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from lendmill.functions.sqltext import array_of
from lendmill.operators.joins import add_mapped_column
from lendmill.operators.profiling import melt
from lendmill.schema import FEATURES

# With more indicators than this, a loan's vector lists only those that are set.
MAX_DENSE_INDICATORS = 64


@dataclass(frozen=True)
class ModelInputs:
    """The ``numeric`` columns, and then for each text column in ``levels`` its values, all in slot order.

    The values are learned once and saved with the model: learning them again from the loans to be scored would
    swap or lose slots whenever their mix differs. A null or unseen value sets no indicator.
    """

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def learn(
        cls,
        loans: DataFrame,
        numeric: Sequence[str] = FEATURES,
        texts: Sequence[str] = ("term",),
    ) -> "ModelInputs":
        """Give every non-null value of the ``texts`` columns a slot: the commonest first, ties by text."""
        levels: dict[str, list[str]] = {name: [] for name in texts}
        counts = (
            melt(loans, texts)
            .dropna(subset=["value"])
            .groupBy("column_name", "value")
            .count()
        )
        for name, value, _ in sorted(
            counts.collect(), key=lambda row: (-row["count"], row.value)
        ):
            levels[name].append(value)
        return cls(list(numeric), levels)

    @classmethod
    def of_terms(cls, terms: Sequence[str]) -> "ModelInputs":
        """The inputs of the scoring model: the twelve features and the given terms."""
        return cls(list(FEATURES), {"term": list(terms)})

    @property
    def n_indicators(self) -> int:
        return sum(map(len, self.levels.values()))

    @property
    def width(self) -> int:
        return len(self.numeric) + self.n_indicators

    def with_array(self, loans: DataFrame, name: str = "features") -> DataFrame:
        """Add the inputs as an array of doubles."""
        slotted, slots = self._with_slots(loans)
        zero = lit(0.0)

        def one_hot(slot: Column, size: int) -> Column:
            marked = concat(
                array_repeat(zero, slot),
                array(lit(1.0)),
                array_repeat(zero, size - 1 - slot),
            )
            return coalesce(marked, array_repeat(zero, size))

        indicators = [
            one_hot(col(slot), len(values))
            for slot, values in zip(slots, self.levels.values(), strict=True)
        ]
        return slotted.withColumn(
            name, concat(array_of(self.numeric, "double"), *indicators)
        ).drop(*slots)

    def with_vector(self, loans: DataFrame, name: str = "features") -> DataFrame:
        """Add the inputs as an MLlib vector, whose size in memory does not grow with the number of values."""
        if self.n_indicators <= MAX_DENSE_INDICATORS:
            return self.with_array(loans, name).withColumn(
                name, array_to_vector(col(name))
            )
        slotted, slots = self._with_slots(loans)
        firsts = accumulate(map(len, self.levels.values()), initial=len(self.numeric))
        marked = array_compact(
            array(
                *[col(slot) + first for slot, first in zip(slots, firsts, strict=False)]
            )
        )
        sparse = struct(
            lit(0).alias("type"),
            lit(self.width).alias("size"),
            concat(
                lit(list(range(len(self.numeric)))).cast("array<int>"), marked
            ).alias("indices"),
            concat(
                array_of(self.numeric, "double"), array_repeat(lit(1.0), F.size(marked))
            ).alias("values"),
        )
        # No function makes a sparse vector, but the JSON reader builds one from the fields that it is stored as.
        vector = from_json(
            to_json(struct(sparse.alias("vector"))),
            StructType().add("vector", VectorUDT()),
        )
        return slotted.withColumn(name, vector["vector"]).drop(*slots)

    def _with_slots(self, loans: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add for each text column the place of the loan's value among its values; return the added names too."""
        slots = [f"_slot_{number}" for number in range(len(self.levels))]
        for slot, (column, values) in zip(slots, self.levels.items(), strict=True):
            loans = add_mapped_column(
                loans,
                column,
                slot,
                {value: place for place, value in enumerate(values)},
                "int",
            )
        return loans, slots
