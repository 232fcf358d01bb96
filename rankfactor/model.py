"""Matrix factorization model with one factor vector per row (side W) and column (side H)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rankfactor.functions.vectors import is_valid_vector

ROWS = "W"
COLUMNS = "H"
DEFAULT_K = 20
SIDES_SCHEMA = "side STRING, id BIGINT, factors ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Model:
    """Row and column ``id, factors`` tables, with unique ids and vectors of ``k`` finite values.

    The predicted weight of an entry is the dot product of its row and column vectors.
    """

    rows: DataFrame
    columns: DataFrame
    k: int

    @classmethod
    def checked(
        cls, rows: DataFrame, columns: DataFrame, k: int = DEFAULT_K
    ) -> "Model":
        """Build a model from two stored factor tables, filtering out invalid vectors."""
        is_valid = is_valid_vector("factors", k)
        return cls(
            *(df.filter(is_valid).select("id", "factors") for df in (rows, columns)), k
        )

    @classmethod
    def from_sides(cls, vectors: DataFrame, k: int) -> "Model":
        """Build a model from a DataFrame of ``side, id, factors``."""
        side_dfs = (vectors.filter(f"side = '{side}'") for side in (ROWS, COLUMNS))
        return cls(*(df.select("id", "factors") for df in side_dfs), k)

    @classmethod
    def split_by_sign(cls, vectors: DataFrame, k: int) -> "Model":
        """Split an ``id, factors`` table into rows (positive ids) and columns (negative ids)."""
        factors = vectors.select("id", "factors")
        return cls(factors, factors, k).signed()

    def signed(self) -> "Model":
        """Keep only positive row ids and negative column ids, as the text format requires."""
        return Model(self.rows.filter("id > 0"), self.columns.filter("id < 0"), self.k)

    def sides(self) -> DataFrame:
        """Return all vectors as ``side, id, factors``."""
        return stack_sides(self.rows, self.columns)


def stack_sides(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, prepending a ``side`` column."""
    return rows.selectExpr(f"'{ROWS}' AS side", "*").unionByName(
        columns.selectExpr(f"'{COLUMNS}' AS side", "*")
    )
