"""Chat formatting: conversations with typed content parts become training texts.

A visitor turns every part of a turn into a piece of text: texts are written out, while images, audio
and documents leave a placeholder and are recorded with the number of tokens they will expand to.
Every piece begins with a control string such as ``<|text|>``. Texts can't contain one: inside them a
backslash goes between ``<`` and ``|``, which reading takes out again. A mask beside the text says which
characters a model learns to write. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
PIECE_START = r"(?=<\|)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


class PartVisitor:
    """Writes one content part, by the method named like its kind. Subclasses may add kinds and sizes.

    Each method returns a piece: what is written, how many of its last characters are text, and for
    attachments their kind, reference and number of tokens.
    """

    patch = 28  # pixels along the side of an image patch, which takes one token
    tokens_per_second = 25
    tokens_per_page = 1024
    kinds = ("text", "image", "audio", "document")

    def text(self, part: Column) -> Column:
        said = escape(part.getField("text"))
        return self.piece(F.concat(F.lit("<|text|>"), said), F.length(said))

    def image(self, part: Column) -> Column:
        across, down = (F.ceil(part.getField(x) / self.patch) for x in ("width", "height"))
        return self.attachment("image", part, across * down)

    def audio(self, part: Column) -> Column:
        return self.attachment("audio", part, F.ceil(part.getField("seconds") * self.tokens_per_second))

    def document(self, part: Column) -> Column:
        return self.attachment("document", part, part.getField("pages") * self.tokens_per_page)

    def other(self, part: Column) -> Column:
        return self.attachment("file", part, F.lit(1))

    def attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        """A placeholder. An unknown size counts as one token, as does one below that."""
        tokens = F.greatest(tokens.cast("long"), F.lit(1).cast("long"))
        return self.piece(F.lit(f"<|{kind}|>"), F.lit(0), F.struct(
            F.lit(kind).alias("kind"), part.getField("uri").alias("uri"), tokens.alias("tokens")))

    def piece(self, written: Column, said: Column, attached: Column | None = None) -> Column:
        nothing = F.lit(None).cast("struct<kind:string,uri:string,tokens:bigint>")
        return F.struct(written.alias("written"), said.cast("int").alias("said"),
                        (nothing if attached is None else attached).alias("attached"))

    def visit(self, part: Column) -> Column:
        kind = part.getField("kind")
        chosen = F.when(part.isNull(), self.text(part))
        for name in self.kinds:
            chosen = chosen.when(kind == name, getattr(self, name)(part))
        return chosen.otherwise(self.other(part))


def text_part(text: str) -> Column:
    """The parts of a turn that is nothing but text."""
    fields = [F.lit("text").alias("kind"), F.col(text).alias("text"),
              *(F.lit(None).alias(x) for x in ("uri", "width", "height", "seconds", "pages"))]
    return F.array(F.struct(*fields)).cast(PARTS)


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", learned: tuple[str, ...] = ("assistant",),
                 visitor: PartVisitor | None = None) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``mask``, ``attachments`` and ``attachment_tokens``.

    ``parts`` holds a turn's content, typed as in ``PARTS``. ``mask`` has an entry for each piece of the
    text: so many characters to ``skip``, then so many to ``learn``. Learned are the texts of roles in
    ``learned``. ``attachments`` are in the order of their placeholders.

    Turns are ordered by ``turn``, nulls first; equal ones by role and content, and repeated rows are
    repeated turns. A null role or text counts as empty, a null part as an empty text, and a turn
    without parts keeps its heading. Unknown kinds leave the placeholder ``<|file|>``. Rows with a null
    id form one conversation. Other columns are ignored. A conversation is one text and so has to fit into a row.
    """
    visitor = visitor or PartVisitor()
    name = F.coalesce(F.col(role), F.lit(""))
    pieces = F.concat(
        F.array(visitor.piece(F.concat(F.lit("<|turn|>"), escape(name)), F.lit(0))),
        F.transform(F.coalesce(F.col(parts), F.array().cast(PARTS)), visitor.visit),
        F.array(visitor.piece(F.lit("<|end|>"), F.lit(0))))
    row = F.struct(F.col(turn).alias("turn"), name.alias("role"), pieces.alias("pieces"))
    whole = (turns.select(F.col(conv_id), row.alias("row")).groupBy(conv_id)
             .agg(F.sort_array(F.collect_list("row")).alias("rows")))

    def runs(x: Column) -> Column:
        def run(piece: Column) -> Column:
            learn = F.when(x.role.isin(*learned), piece.said).otherwise(0)
            return F.struct((F.length(piece.written) - learn).alias("skip"), learn.alias("learn"))
        return F.transform(x.pieces, run)

    placed = F.flatten(F.transform("rows", lambda x: x.pieces))
    attached = F.filter(F.transform(placed, lambda x: x.attached), lambda x: x.isNotNull())
    return whole.select(
        conv_id,
        F.array_join(F.transform(placed, lambda x: x.written), "").alias("formatted"),
        F.flatten(F.transform("rows", runs)).alias("mask"),
        attached.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, x: n + x.tokens))


def read_turns(formatted: str) -> Column:
    """Role and text of every turn of a formatted conversation; attachments are left out."""
    def read(turn: Column) -> Column:
        texts = F.filter(F.split(turn, PIECE_START, -1), lambda x: x.startswith("<|text|>"))
        said = F.transform(texts, lambda x: unescape(F.substr(x, F.lit(len("<|text|>") + 1))))
        return F.struct(unescape(F.substring_index(turn, "<|", 1)).alias("role"), F.array_join(said, "").alias("text"))

    opened = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(opened, 2, F.size(opened)), read)


def read_learned(formatted: str, mask: str) -> Column:
    """The texts under the mask, one after the other."""
    return F.array_join(F.zip_with(
        F.split(formatted, PIECE_START, -1), mask,
        lambda piece, run: unescape(F.substr(piece, run.skip + 1, run.learn))), "")
