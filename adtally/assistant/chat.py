"""Conversation context for resolving logged follow-up questions such as "and only India?"."""

from pyspark.sql import DataFrame

from adtally.operators.ordering import with_preceding_values

MAX_HISTORY_MESSAGES = 4
MAX_HISTORY_ANSWER_CHARS = 300
MAX_PREVIOUS_ANSWER_CHARS = 400


def chat_context(messages: DataFrame) -> DataFrame:
    """Return each user message with up to four preceding messages and the most recent prior answer.

    Answers are truncated to keep prompts short; questions are never truncated.
    """
    line_expr = f"""concat(
        if(is_question, '  User: ' || text, '  Assistant: ' || left(text, {MAX_HISTORY_ANSWER_CHARS})), '\\n'
    )"""
    turns = (
        messages.filter("msg_role IN ('user', 'assistant')")
        .selectExpr(
            "conv_id",
            "turn",
            "msg_role = 'user' AS is_question",
            "coalesce(msg_text, '') AS text",
        )
        .selectExpr(
            "conv_id",
            "turn",
            "if(is_question, text, NULL) AS question",
            f"if(is_question, NULL, left(text, {MAX_PREVIOUS_ANSWER_CHARS})) AS answer",
            f"{line_expr} AS line",
        )
        .dropDuplicates(["conv_id", "turn"])
    )
    turns_with_context = with_preceding_values(
        turns,
        "conv_id",
        ["turn"],
        latest={"previous_answer": "answer"},
        recent={"lines": ("line", MAX_HISTORY_MESSAGES)},
    )
    return turns_with_context.filter("question IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "question",
        "array_join(lines, '') AS history",
        "size(lines) AS history_messages",
        "previous_answer",
    )
