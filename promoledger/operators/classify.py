"""Labelling aggregated rows with a coupon category.

A classifier runs *after* the first aggregation and may read measures as
well as attributes of the aggregated row.  Two forms exist:

* :class:`RuleClassifier` - an ordered list of ``(condition, label)`` rules,
  first match winning, compiled to one ``CASE WHEN`` expression that stays
  inside whole-stage code generation.
* :class:`PythonClassifier` - an arbitrary Python function of the whole row,
  run on executors as an Arrow-batched pandas UDF.  Use it only when the
  rule cannot be written as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTLIER = "outlier"


def _as_col(cond) -> Column:
    return F.expr(cond) if isinstance(cond, str) else cond


@dataclass(frozen=True)
class RuleClassifier:
    """First matching rule wins; rows matching none get ``default``.

    ``reads`` names the columns the rules look at; when they are all
    grouping keys the label can be attached to detail rows directly.
    A null condition (for example ``benefit >= 3000`` on a null benefit)
    does not match.
    """

    rules: Sequence[tuple[object, str]]  # condition as a Column or SQL text
    default: str | None = None
    reads: tuple[str, ...] = ()
    sentinel: str = OUTLIER

    def column(self) -> Column:
        expr = None
        for cond, label in self.rules:
            c = _as_col(cond)
            expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
        default = F.lit(self.default).cast("string")
        return default if expr is None else expr.otherwise(default)

    @property
    def labels(self) -> list[str]:
        """Every label the rules can produce, in ascending order."""
        out = {label for _, label in self.rules}
        if self.default is not None:
            out.add(self.default)
        return sorted(out)

    def reported_labels(self) -> list[str]:
        """Labels that survive outlier removal, ascending."""
        return [x for x in self.labels if x != self.sentinel]


def _whole(column: pd.Series) -> pd.Series:
    """Integers and None: a null elsewhere in the batch must not turn a row's integers into floats."""
    return pd.Series([None if pd.isna(x) else int(x) for x in column], index=column.index, dtype=object)


@dataclass(frozen=True)
class PythonClassifier:
    """A caller's Python function ``row -> label`` applied to whole rows.

    ``fn`` receives one row as a ``pandas.Series`` indexed by column name,
    with nulls and integers as ``None`` and ``int``,
    or a whole batch as a ``pandas.DataFrame`` when ``vectorized`` is set
    (then it must return a ``pandas.Series`` of labels).  ``labels`` lists
    the possible labels, when known, so pivots need no extra pass.
    """

    fn: Callable
    labels_hint: Sequence[str] | None = None
    vectorized: bool = False
    sentinel: str = OUTLIER
    reads: tuple[str, ...] = field(default=())

    def column_for(self, df: DataFrame) -> Column:
        from promoledger.session import ship_library_by_value

        ship_library_by_value()
        fn, vectorized = self.fn, self.vectorized
        whole = [c for c, kind in df.dtypes if kind in ("tinyint", "smallint", "int", "bigint")]

        @F.pandas_udf("string")
        def _label(rows: pd.DataFrame) -> pd.Series:
            if rows.empty:
                return pd.Series([], dtype=object)
            rows = rows.assign(**{c: _whole(rows[c]) for c in whole})
            out = fn(rows) if vectorized else rows.apply(fn, axis=1)
            return pd.Series(out, index=rows.index).astype(object).where(
                pd.notna(out), None
            )

        return _label(F.struct(*[F.col(f"`{c}`") for c in df.columns]))

    @property
    def labels(self) -> list[str] | None:
        return sorted(self.labels_hint) if self.labels_hint is not None else None

    def reported_labels(self) -> list[str] | None:
        labels = self.labels
        return None if labels is None else [x for x in labels if x != self.sentinel]


Classifier = RuleClassifier | PythonClassifier


def classify_rows(df: DataFrame, classifier: Classifier, name: str = "category") -> DataFrame:
    """``df`` with a label column computed from each row."""
    if isinstance(classifier, PythonClassifier):
        return df.withColumn(name, classifier.column_for(df))
    return df.withColumn(name, classifier.column())


def drop_outliers(df: DataFrame, sentinel: str = OUTLIER, name: str = "category") -> DataFrame:
    """Remove rows labelled ``sentinel`` or left without a label."""
    return df.where(F.col(name) != F.lit(sentinel))


# The coupon categories the reports have always used, first match winning:
# coupon 0 is the internal test coupon and is reported as an outlier, then
# reissued coupons, then coupons worth at least 3,000 won, then the rest.
COUPON_CATEGORY_RULES = RuleClassifier(
    rules=(
        ("coupon_id = 0", "outlier"),
        ("issue_kind = 'REISSUE'", "reissue"),
        ("benefit >= 3000", "premium"),
    ),
    default="basic",
    reads=("coupon_id", "issue_kind", "benefit"),
)
