"""Guarded execution of user- or LLM-written SQL: a single read-only query on the analyst views, with a row limit.

Validation uses Spark's own parser, so keywords in comments and string literals don't affect it. The statement is
validated before anything in it is resolved or executed.
"""

import json
import re
import threading
from collections.abc import Iterator

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from adtally.session import changed_settings

ANALYST_VIEWS = frozenset({"daily_detail", "kpi_summary"})
MAX_RESULT_ROWS = 50

# Logical plan nodes that Spark's parser produces for read-only queries. Commands and scripts produce other nodes.
_ALLOWED_PLAN_NODES = frozenset(
    {
        "Aggregate",
        "Distinct",
        "Except",
        "Filter",
        "Generate",
        "GlobalLimit",
        "Intersect",
        "Join",
        "LateralJoin",
        "LimitAll",
        "LocalLimit",
        "LocalRelation",
        "Offset",
        "OneRowRelation",
        "Pivot",
        "Project",
        "RepartitionByExpression",
        "Sample",
        "Sort",
        "SubqueryAlias",
        "Union",
        "Unpivot",
        "UnresolvedHaving",
        "UnresolvedHint",
        "UnresolvedInlineTable",
        "UnresolvedRelation",
        "UnresolvedSubqueryColumnAliases",
        "UnresolvedTableValuedFunction",
        "UnresolvedTVFAliases",
        "UnresolvedWith",
        "WithWindowDefinition",
    }
)
# Table-valued functions that only expand their arguments into rows.
_GENERATORS = frozenset(
    {
        "explode",
        "explode_outer",
        "inline",
        "inline_outer",
        "json_tuple",
        "posexplode",
        "posexplode_outer",
        "stack",
        "variant_explode",
        "variant_explode_outer",
    }
)
_CODE_EXECUTION_FUNCTIONS = frozenset({"java_method", "reflect", "try_reflect"})
_SETTINGS_LOCK = threading.Lock()


class RefusedStatement(ValueError):
    """Raised when the SQL is not a single read-only query on the analyst views."""


def normalize_statement(sql_text: str) -> str:
    """Strip the Markdown code fence and trailing semicolons that LLMs often add."""
    unfenced = re.sub(r"\A```sql", "", sql_text.strip(), flags=re.IGNORECASE)
    return unfenced.removesuffix("```").strip().rstrip("; \t\r\n")


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _iter_nodes(tree) -> Iterator[dict]:
    if isinstance(tree, dict):
        yield tree
        tree = list(tree.values())
    if isinstance(tree, list):
        for child in tree:
            yield from _iter_nodes(child)


def _validate_expression(expression, subqueries_allowed: bool = True) -> None:
    for node in _iter_nodes(json.loads(expression.toJSON())):
        node_type = str(node.get("class")).rpartition(".")[2]
        if node_type == "ExpressionWithUnresolvedIdentifier":
            raise RefusedStatement("names may not be computed")
        if node_type == "UnresolvedFunction" and _CODE_EXECUTION_FUNCTIONS & {
            *re.findall(r"\w+", node["nameParts"].lower())
        }:
            raise RefusedStatement(f"the function {node['nameParts']} is not allowed")
        if "plan" in node and not subqueries_allowed:
            raise RefusedStatement("a named window may not hold a subquery")


def _validate_plan(plan, allowed_relations: frozenset[str]) -> None:
    node_type = plan.nodeName()
    if node_type not in _ALLOWED_PLAN_NODES:
        raise RefusedStatement(
            f"only a plain query is allowed, but this has the step {node_type}"
        )
    if node_type == "UnresolvedRelation":
        name = _seq_to_list(plan.multipartIdentifier())
        if len(name) > 1 or name[0].lower() not in allowed_relations:
            raise RefusedStatement(
                f"{'.'.join(name)} is not one of the views {', '.join(sorted(ANALYST_VIEWS))}"
            )
    elif node_type == "UnresolvedTableValuedFunction":
        name = ".".join(_seq_to_list(plan.name()))
        if name.lower() not in _GENERATORS:
            raise RefusedStatement(f"the table function {name} is not allowed")
    elif node_type == "UnresolvedWith":
        for cte in _seq_to_list(plan.cteRelations()):
            allowed_with_cte = allowed_relations | {cte._1().lower()}
            _validate_plan(
                cte._2(),
                allowed_with_cte if plan.allowRecursion() else allowed_relations,
            )
            allowed_relations = allowed_with_cte
    elif node_type == "WithWindowDefinition":
        for window in _seq_to_list(plan.windowDefinitions().values().toList()):
            _validate_expression(window, subqueries_allowed=False)
    for expression in _seq_to_list(plan.expressions()):
        _validate_expression(expression)
    for subplan in _seq_to_list(plan.children()) + _seq_to_list(plan.subqueries()):
        _validate_plan(subplan, allowed_relations)


def run_sql(
    spark: SparkSession, sql_text: str | None, max_rows: int = MAX_RESULT_ROWS
) -> DataFrame:
    """Run a query on the session's analyst views, returning at most ``max_rows`` rows regardless of its own LIMIT.

    Raises ``RefusedStatement`` for anything other than a single read-only query on those views.
    """
    statement = normalize_statement(sql_text or "")
    if not statement:
        raise RefusedStatement("there is no statement")
    # Disable substitution, or Spark expands ${...} to a config value or environment variable, even in string literals.
    with _SETTINGS_LOCK, changed_settings(
        spark, {"spark.sql.variable.substitute": False}
    ):
        try:
            plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        except ParseException as error:
            raise RefusedStatement(
                f"not a single valid statement: {error.getMessage()}"
            ) from error
        _validate_plan(plan, ANALYST_VIEWS)
        return spark.sql(statement).limit(max_rows)
