"""Format conversations for training as one string each, with the spans the loss covers.

A turn is ``<turn role>text</turn>``.  Texts are escaped so that ``<`` occurs in markers only; ``read_turns`` undoes
this exactly.  A turn's content is a list of typed parts.  Text parts are written out; images, audio clips and
documents become placeholders in the order of the parts, and a list of attachments records what each placeholder stands
for, where it is, and how many tokens it takes once a model's processor expands it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<kind: string, text: string, uri: string, amount: double>>"
# Tokens for each unit of an attachment's amount: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 1024.0}

_END = "</turn>"


def escape(text: Column) -> Column:
    """``text`` without ``<`` and ``>``; ``unescape`` restores it."""
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """Content of a turn that is plain text (null: no text)."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("double").alias("amount"))).cast(PARTS)


def _written(part: Column) -> Column:
    kind = F.coalesce(part["kind"], F.lit("text"))
    # Without its slashes, no kind can write the mark that ends a turn.
    return F.when(kind == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<"), F.replace(escape(kind), F.lit("/"), F.lit("&#47;")), F.lit(">")))


def format_conversations(turns: DataFrame, tokens_per_unit: Mapping[str, float] = TOKENS_PER_UNIT,
                         learned_role: str = "assistant") -> DataFrame:
    """One formatted string per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts`` of type PARTS).

    Turns follow the number in ``turn`` (null first), then role and content; repeated rows are turns of their own.
    Returns ``conv_id``, ``formatted``, ``n_turns``, ``loss_spans`` (start and length, in characters of ``formatted``,
    of the content of each turn of ``learned_role``), ``attachments`` (kind, uri, tokens and the position of their
    placeholder, in order) and ``attachment_tokens``.  Null roles, contents and texts are empty; parts without a kind
    are text; kinds without a rate take one token per unit, and attachments without an amount one unit.  Rows without
    ``conv_id`` form one conversation.  A conversation's string is built in one task, as it is one value of the result.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    rates = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])
    # Text written before each part gives the placeholders' positions.
    placed = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind: string, uri: string, tokens: bigint, at: int>>").alias("found")),
        lambda a, p: F.struct(
            (a["at"] + F.length(_written(p))).alias("at"),
            F.when(F.coalesce(p["kind"], F.lit("text")) == "text", a["found"]).otherwise(F.concat(a["found"], F.array(F.struct(
                p["kind"].alias("kind"), p["uri"].alias("uri"),
                F.ceil(F.coalesce(p["amount"], F.lit(1.0)) * F.coalesce(F.try_element_at(rates, p["kind"]), F.lit(1.0))).alias("tokens"),
                a["at"].alias("at"))))).alias("found")),
        lambda a: a["found"])
    role = F.coalesce("role", F.lit(""))
    written = turns.select(
        "conv_id", "turn", role.alias("role"), F.concat(F.lit("<turn "), escape(role), F.lit(">")).alias("head"),
        F.concat_ws("", F.transform(parts, _written)).alias("body"),
        F.when(F.exists(parts, lambda p: p["kind"] != "text"), placed).alias("found"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    length = F.length("head") + F.length("body") + len(_END)
    before = F.coalesce(F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (written.withColumn("begin", before).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("begin", "role", "head", "body", "found"))).alias("turns"))
            .select("conv_id",
                    F.concat_ws("", F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(_END)))).alias("formatted"),
                    F.size("turns").cast("long").alias("n_turns"),
                    F.transform(F.filter("turns", lambda t: t["role"] == learned_role),
                                lambda t: F.struct((t["begin"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))).alias("loss_spans"),
                    F.flatten(F.transform("turns", lambda t: F.transform(
                        F.coalesce(t["found"], F.array().cast("array<struct<kind: string, uri: string, tokens: bigint, at: int>>")),
                        lambda a: F.struct(a["kind"].alias("kind"), a["uri"].alias("uri"), a["tokens"].alias("tokens"),
                                           (t["begin"] + F.length(t["head"]) + a["at"]).alias("position"))))).alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])))


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted string, in order.  Placeholders stay in the text."""
    turns = F.filter(F.split(formatted, _END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring(t, F.lit(len("<turn ") + 1), F.instr(t, ">") - len("<turn ") - 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, ">") + 1, F.length(t))).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss covers, unescaped."""
    return F.concat_ws("", F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and return digests of what is read back."""
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return (formatted.withColumn("loss", loss)
            .select("conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
                    F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars")))
