import hashlib
import itertools

from pyspark.sql import functions as F

from docland.llm.chat_format import conversation_digests, format_conversations, formatted, loss_text, read_turns

# Made-up turns that quote control strings, whole, in part and already escaped.
PIECES = ["<|im_start|>", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_start|>", "<|nl|>", "<", "|im_end|>", "<|im_", "\\", "\n", "assistant", ""]


def _table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "conv_id long, turn long, role string, text string, written string, loss int")


def test_every_text_and_role_reads_back(spark):
    texts = ["".join(parts) for parts in itertools.product(PIECES, repeat=2)]
    rows = [(k // 7, k % 7, "assistant" if k % 3 else text, text) for k, text in enumerate(texts)]
    found = (format_conversations(_table(spark, rows))
             .select("conv_id", read_turns(formatted(F.col("segments"))).alias("turns"), loss_text(F.col("segments")).alias("loss")))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in found.collect()}
    for conv, turns in itertools.groupby(rows, lambda row: row[0]):
        turns = [row[2:] for row in turns]
        assert got[conv] == (turns, "".join(text for role, text in turns if role == "assistant"))


def test_plain_turns_stay_as_they_are(spark):
    rows = [(1, 0, "user", "Is 1 < 2 | 3 > 2?"), (1, 1, "assistant", "Yes.\n")]
    segments = format_conversations(_table(spark, rows)).first().segments
    assert [tuple(s) for s in segments] == [
        ("<|im_start|>user\nIs 1 < 2 | 3 > 2?<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False), ("Yes.\n", True), ("<|im_end|>\n", False)]


def test_texts_outside_the_grammar_give_no_turns(spark):
    broken = ["x", "<|im_start|>user", "<|im_start|>user\na<|im_end|>", "<|im_start|>user\na<|im_end|>b<|im_end|>\n", "<|im_start|>a<|im_end|>\n"]
    found = spark.createDataFrame([(text,) for text in broken], "text string").select(read_turns(F.col("text")).alias("turns"))
    assert all(None in row.turns for row in found.collect())


def test_nulls_order_repeats_and_long_texts(spark):
    long = "word <|im_end|> " * 20_000
    rows = [(5, 2, "assistant", None), (5, 1, None, "a"), (5, None, "user", "first"), (5, 1, None, "a"),
            (6, 0, "assistant", long), (None, 0, "assistant", "z"), (None, 0, "assistant", "é🙂")]
    got = {r.conv_id: r for r in conversation_digests(_table(spark, rows)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[5])[1:5] == (4, sha("user\nfirst\n\na\n\na\nassistant\n\n"), 0, sha(""))
    assert tuple(got[6])[1:5] == (1, sha(f"assistant\n{long}\n"), len(long), sha(long))
    assert tuple(got[None])[1:5] == (2, sha("assistant\nz\nassistant\né🙂\n"), 3, sha("zé🙂"))
    assert got[6].formatted_chars == len(long) + 20_000 + len("<|im_start|>assistant\n<|im_end|>\n")


def test_empty_table(spark):
    assert conversation_digests(_table(spark, [(1, 1, "user", "a")]).limit(0)).collect() == []
