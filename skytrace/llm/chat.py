"""Chat formatting: records of many layouts into one template with a loss mask.

Each record is a variant value (``parse_json`` of a JSON line, say). The nested field
paths of a record are hashed to a fingerprint, which selects a declarative mapping to
canonical turns (role, text). The turns are then written in a template whose control
strings can't occur inside a text, because those are escaped reversibly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"

#: Control strings of this template and of other common ones; none is left intact inside a text.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

TURNS = "array<struct<role:string,text:string>>"
SPANS = "array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class Layout:
    """How records with the field paths of ``example`` (a JSON record) become turns.

    Either ``fields`` lists (role, field) pairs in order, or ``messages`` names an array
    of objects with the fields ``role`` and ``text``, ordered by ``order`` if given.
    ``roles`` renames roles.
    """

    example: str
    fields: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = "role"
    text: str = "content"
    order: str = ""
    roles: tuple[tuple[str, str], ...] = ()

    def turns(self, record: Column) -> Column:
        if not self.messages:
            each = [F.struct(F.lit(role).alias("role"), F.coalesce(F.try_variant_get(record, f"$.{field}", "string"), F.lit("")).alias("text")) for role, field in self.fields]
            return F.array(*each)
        order = f"`{self.order}`:long," if self.order else ""
        rows = F.try_variant_get(record, f"$.{self.messages}", f"array<struct<{order}`{self.role}`:string,`{self.text}`:string>>")
        if self.order:
            rows = F.array_sort(rows)

        def turn(m: Column) -> Column:
            role = F.coalesce(m[self.role], F.lit(""))
            for old, new in self.roles:
                role = F.when(m[self.role] == old, new).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(m[self.text], F.lit("")).alias("text"))

        return F.transform(rows, turn)


LAYOUTS = (
    Layout('{"prompt": "", "completion": ""}', (("user", "prompt"), ("assistant", "completion"))),
    Layout('{"prompt": "", "response": ""}', (("user", "prompt"), ("assistant", "response"))),
    Layout('{"question": "", "answer": ""}', (("user", "question"), ("assistant", "answer"))),
    Layout('{"instruction": "", "output": ""}', (("user", "instruction"), ("assistant", "output"))),
    Layout('{"system": "", "instruction": "", "output": ""}', (("system", "system"), ("user", "instruction"), ("assistant", "output"))),
    Layout('{"instruction": "", "input": "", "output": ""}', (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout('{"messages": [{"role": "", "content": ""}]}', messages="messages"),
    Layout('{"conversations": [{"from": "", "value": ""}]}', messages="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout('{"turns": [{"turn": 0, "role": "", "text": ""}]}', messages="turns", text="text", order="turn"),
)


def schema_fingerprint(record: Column) -> Column:
    """Hash (long) of a variant's nested field paths. Value types don't matter, so a null field counts as present."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r"(?<=: |<)[A-Z_]+(\([^)]*\))?(?=[,>])", ""))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns (array of role and text) of a variant record by the layout that its fingerprint selects.

    Null where no layout has the record's field paths; a null role or text inside a known layout is empty.
    """
    out = F.lit(None).cast(TURNS)
    seen = schema_fingerprint(record)
    for x in layouts:
        out = F.when(seen == schema_fingerprint(F.parse_json(F.lit(x.example))), x.turns(record)).otherwise(out)
    return out


_HEADS = "".join(sorted({re.escape(c[0]) for c in CONTROL}))
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([{_HEADS}])(\\*)({_TAILS})")
_ESCAPED = re.compile(rf"([{_HEADS}])\\(\\*)({_TAILS})")
_TURN = re.compile(re.escape(BEGIN) + "(.*?)\n(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """A text without control strings: one backslash more after the first character of each."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]], trained: tuple[str, ...] = ("assistant",)) -> tuple[str, list[tuple[int, int]]]:
    """The template's text for (role, text) turns, and the spans (in code points) of texts of ``trained`` roles."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = BEGIN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role in trained:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` wrote."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    return [(role(r), unescape(t)) for r, t in _TURN.findall(formatted)]


def format_chat(turns: Column) -> Column:
    """Template text and loss spans (struct of text and loss_spans) of an array of turns; null turns give an empty text."""

    @F.arrow_udf(f"struct<text:string,loss_spans:{SPANS}>")
    def write(turns: pa.Array) -> pa.Array:
        done = [render([(t["role"] or "", t["text"] or "") for t in x or []]) for x in turns.to_pylist()]
        spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array(spans, pa.list_(kind))], ["text", "loss_spans"])

    return write(turns)


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted text."""

    @F.arrow_udf(TURNS)
    def read(formatted: pa.Array) -> pa.Array:
        kind = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array([[{"role": r, "text": t} for r, t in read_turns(x or "")] for x in formatted.to_pylist()], pa.list_(kind))

    return read(formatted)


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""

    @F.arrow_udf("string")
    def cut(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        both = zip(formatted.to_pylist(), spans.to_pylist())
        return pa.array(["".join(unescape(x[s["start"] : s["end"]]) for s in m or []) for x, m in both], pa.string())

    return cut(formatted, spans)
