"""JSON objects with a repeated key parse alike, whatever ran before in the session."""

from caudal.operators import conversations


def test_repeated_keys_parse_in_a_plain_session(spark):
    # A made-up call with a repeated argument.
    steps = spark.createDataFrame([("r", 0, None, "read_page", '{"page_id":"a","page_id":"b"}', None)],
                                  "run_id string, step int, content string, tool string, args string, error string")
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    try:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
        assert conversations.validate_tool_calls(steps).first().status == "ok"
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)
