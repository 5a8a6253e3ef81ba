"""Chat transcripts as training text, with Spark expressions only.

The template is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. Adjacent turns of one role form one block, their texts divided by ``<|im_sep|>``.
Inside roles and texts, ``<|`` becomes ``<\\|`` (and ``<\\|`` gets one more backslash), so
no text can open or close a turn, and every transcript can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    """``text`` without any control string in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted transcript per conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, then role and text, so ties and repeated rows have a
    fixed place. Null roles and texts are empty; rows with a null ``turn`` come first.
    Returns ``conv_id``, ``segments`` (pieces of the transcript in order, each with
    ``loss``: true for the texts of ``trained_role``, on which a model is trained) and
    ``formatted``, the segments put together.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.replace(escape(F.coalesce(F.col("role").cast("string"), F.lit(""))), F.lit("\n"), F.lit(LINE)).alias("role"),
        escape(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    talks = rows.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    talks = talks.withColumn("firsts", F.expr(
        "filter(sequence(0, size(turns) - 1), i -> i = 0 or turns[i].role <> turns[i - 1].role)"))
    talks = talks.withColumn("blocks", F.expr(
        "transform(firsts, (i, k) -> struct(turns[i].role as role,"
        " transform(slice(turns, i + 1, coalesce(get(firsts, k + 1), size(turns)) - i), t -> t.text) as texts))"))
    segments = F.expr(f"""flatten(transform(blocks, b -> concat(
        array(struct(concat('{START}', b.role, '\\n') as text, false as loss)),
        flatten(transform(b.texts, (t, i) -> array(
            struct(if(i = 0, '', '{SEPARATOR}') as text, false as loss),
            struct(t as text, b.role = '{trained_role}' as loss)))),
        array(struct('{END}\\n' as text, false as loss)))))""")
    talks = talks.select("conv_id", segments.alias("segments"))
    return talks.withColumn("formatted", F.expr("array_join(transform(segments, s -> s.text), '')"))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, as an array of (role, text), read from its text alone."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda block: block != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        begin = F.length(role) + 2
        body = F.substring(block, begin, F.length(block) - begin - len(END))
        name = unescape(F.replace(role, F.lit(LINE), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(name.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def transcript_digests(talks: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, to compare them with their source.

    Per conversation: the number of turns, the SHA-256 of ``role``, line break, text and line
    break for each turn, and the size and SHA-256 of all text that carries loss.
    """
    learned = F.expr("filter(segments, s -> s.loss)")
    talks = talks.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                         F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
