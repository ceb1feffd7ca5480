from tablewright.operators.tokens import translate_tokens
from tablewright.session import session_settings
from tablewright.sources.tables import create_literal_table
from tests.support import assert_same_rows, get_executed_plan


def test_translate_tokens_avoids_reaggregation_with_large_dictionary(spark):
    dictionary_df = create_literal_table(
        spark, [("cats", "cat"), ("the", None)], "token string, translation string"
    )
    rows = [
        (1, "the cats  sat"),
        (1, "the cats  sat"),
        (2, ""),
        (3, None),
        (None, "dogs"),
    ]
    expected = [
        (1, "cat sat", 2, 1),
        (1, "cat sat", 2, 1),
        (2, "", 0, 0),
        (3, "", 0, 0),
        (None, "dogs", 1, 0),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        translated_df = translate_tokens(
            create_literal_table(spark, rows, "id bigint, text string"),
            "text",
            dictionary_df,
        )
        assert "collect_list" not in get_executed_plan(translated_df)
        assert_same_rows(translated_df, expected)
