"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.chat_layouts import LAYOUTS, Layout, with_turns
from siteledger.llm.tasks import map_rows


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opener``, role, ``separator``, text and ``closer``.

    Roles and texts are escaped by inserting a backslash after the first character of every marker
    or ``reserved`` string, and after every backslash. This prevents content from injecting a turn
    or a control token, and `unescape` reverses it losslessly.
    """

    opener: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closer: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        *("<s>", "</s>", "<|endoftext|>"),
        *("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"),
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.opener, self.separator, self.closer)
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "A control string needs two or more characters and no backslash"
            )
        if any(
            marker.startswith(marker[i:])
            for marker in markers
            for i in range(1, len(marker))
        ):
            raise ValueError("A marker must not end the way it begins")

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text of ``turns`` and its loss spans as code point offsets."""
        segments, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = self.opener + self.escape(role) + self.separator
            body = self.escape(text)
            if role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            segments += [header, body, self.closer]
            offset += len(header) + len(body) + len(self.closer)
        return "".join(segments), loss_spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by `render` back into ``(role, text)`` turns."""
        for turn in formatted.split(self.closer)[:-1]:
            role, _, text = turn.removeprefix(self.opener).partition(self.separator)
            yield self.unescape(role), self.unescape(text)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        control_tokens = (self.opener, self.separator, self.closer, *self.reserved)
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    part_chars: int = 1 << 20,
    conv_id: str = "conv_id",
    position: str | None = None,
    record: str = "record",
) -> DataFrame:
    """Render chat records of any known layout as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    A conversation is one record, or several ordered by the ``position`` column. Concatenating its
    parts in ascending ``part`` order gives the full text. A part ends after the record that takes
    it over ``part_chars``, or at a partition boundary, so a conversation does not have to fit in a
    single task.

    A null ``conv_id`` is treated as a regular key. Null positions sort last, ties are broken by
    role and text, and duplicate records are kept. ``n_unread`` counts the records in a part that
    `with_turns` could not fully parse; call it to inspect their ``unread_paths``. Empty input gives
    empty output, and other columns are ignored.
    """
    sort_cols = [F.col("conv_id"), F.col("position").asc_nulls_last()]
    partitioned_records = records.select(
        F.col(conv_id).alias("conv_id"),
        (F.col(position) if position else F.lit(0)).alias("position"),
        F.col(record).alias("record"),
    ).repartitionByRange(*sort_cols)
    sorted_records = with_turns(partitioned_records, layouts).sortWithinPartitions(
        *sort_cols, "turns"
    )

    def render_partition(rows: Iterable[dict]) -> Iterator[tuple]:
        for conversation_id, conversation_rows in groupby(rows, itemgetter("conv_id")):
            part_ids = count(TaskContext.get().partitionId() << 32)
            for turns, n_unread in _split_into_parts(conversation_rows, part_chars):
                yield conversation_id, next(part_ids), *template.render(turns), n_unread

    output_schema = (
        f"conv_id {partitioned_records.dtypes[0][1]}, part bigint, text string,"
        " loss_spans array<struct<start int, stop int>>, n_unread bigint"
    )
    is_unread = (F.isnull("layout") | (F.size("unread_paths") > 0)).alias("is_unread")
    return map_rows(
        sorted_records.select("conv_id", is_unread, "turns"),
        render_partition,
        output_schema,
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit checksums from only the text and spans of `format_conversations` output.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. SHA-256 must be computed
    sequentially, so a conversation's parts are streamed through a single task, one at a time.
    """

    def hash_partition(rows: Iterable[dict]) -> Iterator[tuple]:
        for conversation_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for part in parts:
                n_chars += len(part["text"])
                for role, text in template.parse(part["text"]):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in part["loss_spans"]:
                    loss_text = template.unescape(
                        part["text"][span["start"] : span["stop"]]
                    )
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conversation_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    parts = formatted_df.select("conv_id", "part", "text", "loss_spans")
    output_schema = (
        f"conv_id {parts.dtypes[0][1]}, n_turns bigint, turns_sha256 string, loss_chars bigint,"
        " loss_sha256 string, formatted_chars bigint"
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(sorted_parts, hash_partition, output_schema)


def _split_into_parts(
    records: Iterable[dict], part_chars: int
) -> Iterator[tuple[list, int]]:
    turns, n_unread, n_chars = [], 0, 0
    for record in records:
        if n_chars > part_chars:
            yield turns, n_unread
            turns, n_unread, n_chars = [], 0, 0
        n_unread += record["is_unread"]
        for turn in record["turns"]:
            turns.append((turn["role"], turn["text"]))
            n_chars += 1 + len(turn["role"]) + len(turn["text"])
    yield turns, n_unread
