"""Label rows using long, ordered lists of conditions."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from sponsorscope.functions.patterns import Branch, first_label_sql
from sponsorscope.functions.text import sql_string

# The JVM does not JIT-compile methods over 8,000 bytes, so they run several times slower. Roughly this
# much SQL generates a method of that size.
_MAX_SQL_CHARS_PER_STEP = 2_400


def with_first_label(
    df: DataFrame, output_column: str, branches: Sequence[Branch]
) -> DataFrame:
    """Add the label of the first matching condition, or null if none match. Later conditions are not evaluated."""
    return _fold_expressions(
        df,
        output_column,
        "coalesce",
        "string(NULL)",
        map(first_label_sql, _chunk_branches(branches)),
    )


def with_all_labels(
    df: DataFrame, output_column: str, branches: Sequence[Branch]
) -> DataFrame:
    """Add an array of the distinct labels of all matching conditions, in branch order."""

    def all_labels_sql(chunk: Sequence[Branch]) -> str:
        labels = ", ".join(
            f"if({condition}, {sql_string(label)}, NULL)" for condition, label in chunk
        )
        return f"array_compact(array({labels}))"

    return _fold_expressions(
        df,
        output_column,
        "array_union",
        "CAST(array() AS array<string>)",
        map(all_labels_sql, _chunk_branches(branches)),
    )


def _chunk_branches(branches: Sequence[Branch]) -> Iterator[list[Branch]]:
    chunk: list[Branch] = []
    for branch in branches:
        if (
            chunk
            and sum(len(condition) for condition, _ in (*chunk, branch))
            > _MAX_SQL_CHARS_PER_STEP
        ):
            yield chunk
            chunk = []
        chunk.append(branch)
    if chunk:
        yield chunk


def _fold_expressions(
    df: DataFrame,
    output_column: str,
    merge_func: str,
    initial: str,
    exprs: Iterable[str],
) -> DataFrame:
    """Fold SQL expressions into ``output_column``, evaluating each in a separate plan operator.

    Exploding a single-element array preserves the row count. It stops the optimizer from collapsing
    the steps and from inlining their conditions into every downstream filter on the label.
    """
    acc, step_columns = initial, []
    for i, expr in enumerate(exprs):
        step_columns.append(f"_step_{i}")
        df = df.selectExpr(
            "*", f"explode(array({merge_func}({acc}, {expr}))) AS {step_columns[-1]}"
        )
        acc = step_columns[-1]
    return df.selectExpr(
        f"* EXCEPT ({', '.join(step_columns)})" if step_columns else "*",
        f"{acc} AS {output_column}",
    )
