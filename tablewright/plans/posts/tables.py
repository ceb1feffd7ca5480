"""Table definitions for short posts and the word lexicon."""

from tablewright.sources.tables import Table

SHORT_POSTS = Table("short_posts", "post_id bigint, text string, target int")
WORD_LEXICON = Table("word_lexicon", "word string, lemma string, is_stop boolean")

IS_LABELLED = "target IN (0, 1)"
