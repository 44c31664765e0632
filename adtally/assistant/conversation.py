"""Interactive conversations in which follow-up questions can reference the assistant's earlier answers."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import concat_ws, explode, expr, lit, map_from_arrays, nullif

from adtally.assistant.mentions import label_phrases
from adtally.assistant.reading import FILTERS, read_questions
from adtally.assistant.replies import label_condition, reply_columns, result_summaries
from adtally.assistant.requests import CARRIED, as_requests, with_settings
from adtally.assistant.results import days_of_one_scope, result_rows
from adtally.assistant.vocabulary import LABELS
from adtally.operators.filters import Slicers
from adtally.operators.frames import create_literal_table
from adtally.sources.scratch import pin

QUESTION_SCHEMA = "conv_id bigint, turn bigint, part int, question string, as_of date"


@dataclass(frozen=True)
class Answer:
    """A reply. ``rows`` has ``rank_no``, ``member``, ``metric`` and ``metric_value``, and is empty if unanswered."""

    outcome: str
    sql_text: str | None
    explanation: str
    rows: DataFrame


@dataclass(frozen=True)
class _ListResult:
    """An earlier answer that listed labels of one ``kind``. Its rows stay in Spark as a temporary ``view``."""

    kind: str
    view: str
    row_count: int


class Conversation:
    """Answers successive questions on ``ads_and_sales``. Periods are relative to ``today`` (default: latest date)."""

    def __init__(
        self, ads_and_sales: DataFrame, events: DataFrame, today: date | None = None
    ):
        self._rows, self._events = ads_and_sales, events
        self._phrases = label_phrases(ads_and_sales)
        self._calendar = pin(ads_and_sales.select("date_id", "month_start").distinct())
        self._today = (
            today
            or self._calendar.selectExpr(
                "coalesce(max(date_id), current_date())"
            ).first()[0]
        )
        self._settings: dict = {}
        self._listings: list[_ListResult] = []
        self._narrowed_to: dict[str, _ListResult] = {}

    def _follow(self, parsed: Row) -> dict:
        """Restrict the scope to the earlier list result a question references, or mark the reference as unparsed."""
        matches = [
            result
            for result in self._listings
            if parsed.points_at in ("any", result.kind)
        ]
        if parsed.points_at and (
            not matches or parsed.points_at_one and matches[-1].row_count > 1
        ):
            return {"unread": parsed.pointer}
        if not parsed.follows_up and parsed.metrics:
            self._narrowed_to = {}
        elif not parsed.unread:
            overridden_kinds = [
                kind
                for kind, name in FILTERS.items()
                if parsed[name] and parsed[name].wanted
            ]
            retained = {
                kind: result
                for kind, result in self._narrowed_to.items()
                if kind not in overridden_kinds
            }
            self._narrowed_to = retained | {
                result.kind: result for result in matches[-1:]
            }
        return {"breakdown": parsed.breakdown or matches[-1].kind} if matches else {}

    def _one_row(self, values: dict, template: DataFrame) -> DataFrame:
        return create_literal_table(
            template.sparkSession,
            [values],
            template.schema.simpleString().removeprefix("struct<")[:-1],
        )

    def _request(self, question: str) -> DataFrame:
        record = {
            "conv_id": 0,
            "turn": 0,
            "part": 0,
            "question": question,
            "as_of": self._today,
        }
        parsed_df = read_questions(
            create_literal_table(self._rows.sparkSession, [record], QUESTION_SCHEMA),
            self._phrases,
        )
        parsed = parsed_df.first()
        settings_df = with_settings(
            self._one_row(
                parsed.asDict(recursive=True) | self._follow(parsed), parsed_df
            )
        )
        settings = settings_df.first().asDict(recursive=True)
        template = settings_df.selectExpr(
            "*", *(f"{slot}_set AS {slot}_before" for slot in CARRIED)
        )
        request = as_requests(
            self._one_row(settings | self._settings, template), self._events
        )
        self._settings |= {
            f"{slot}_before": settings[f"{slot}_set"]
            for slot in CARRIED
            if settings[f"{slot}_set"]
        }

        predicates = [
            f"{LABELS[kind].member} IN (SELECT member FROM {result.view})"
            for kind, result in self._narrowed_to.items()
        ]
        condition = concat_ws(" AND ", expr(label_condition()), *map(lit, predicates))
        scope_description = lit("of the earlier answer" if predicates else None).cast(
            "string"
        )
        return pin(
            request.withColumns(
                {"condition": nullif(condition, lit("")), "among": scope_description}
            )
        )

    def _selected_rows(self, request: Row) -> DataFrame:
        date_filter = Slicers(request.date_from, request.date_to)
        df = (
            date_filter.with_month_before() if request.is_change else date_filter
        ).apply(self._rows)
        df = df if request.with_store else df.filter("feed = 'ads'")
        return df.filter("false" if request.refusal else request.condition or "true")

    def ask(self, question: str) -> Answer:
        """Answer a question, or explain why it was rejected. It may reference any earlier question or answer."""
        requests = self._request(question)
        request = requests.first()
        daily_df = days_of_one_scope(
            request.scope, request.label_breakdown, self._selected_rows(request)
        )
        results = pin(result_rows(requests, daily_df, self._calendar))
        reply = (
            requests.join(result_summaries(results), "request", "left")
            .selectExpr(*reply_columns())
            .first()
        )
        if request.label_breakdown and not request.refusal:
            self._listings.append(
                _ListResult(
                    request.label_breakdown,
                    f"answer_{uuid.uuid4().hex}",
                    reply.row_count,
                )
            )
            results.createTempView(self._listings[-1].view)
        exploded_metrics = explode(
            map_from_arrays(lit(request.metrics or ["none"]), "figures")
        )
        answer_df = results.select(
            "rank_no", "member", exploded_metrics.alias("metric", "metric_value")
        )
        return Answer(reply.outcome, reply.sql_text, reply.answer, answer_df)
