"""Test that operators that decode text in Python handle invalid UTF-8. The input is synthetic."""

from pyspark.sql.functions import col, lit

from tickerpulse.llm import chat, secret_scan, sentence_pieces, subword_model, toxicity


def test_invalid_byte_decodes_to_replacement_character(spark, tmp_path):
    text = lit(b"\x80 token=example").cast("string")
    df = spark.range(1).select(
        text.alias("text"),
        *[col("id").alias(key) for key in ("doc_id", "conv_id", "turn")]
    )
    model = sentence_pieces.load_model()
    assert (
        sentence_pieces.decode(sentence_pieces.encode(df, model), model).first().text
        == "� token=example"
    )
    assert toxicity.score(df, subword_model.train([], [])).first().predicted == 0
    assert secret_scan.scan(df, str(tmp_path)).first().findings == [("assign", 2, 15)]
    assert (
        "� token"
        in chat.format_conversations(df.withColumn("role", lit("user")))
        .first()
        .formatted
    )
