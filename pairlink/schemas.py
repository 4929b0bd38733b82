"""Input table schemas, with columns in file order."""

PAIR_KEY = ("source_id", "target_id")
SIDES = ("source", "target")
SPLITS = ("train", "test")
TEXT_FIELDS = ("title", "abstract")
PAPER_COLUMNS = ("paper_id", "pub_year", "title", "authors", "journal", "abstract")

PAPER_DETAILS = (
    "pub_year INT, title STRING, authors STRING, journal STRING, abstract STRING"
)

PAPERS = f"paper_id BIGINT, {PAPER_DETAILS}"
PAIRS = "source_id BIGINT, target_id BIGINT"
LABELLED_PAIRS = f"{PAIRS}, label DOUBLE"
PAPER_UPDATES = (
    f"update_id BIGINT, paper_id BIGINT, changed_at TIMESTAMP_NTZ, {PAPER_DETAILS}"
)
SUBMISSIONS = f"submission_id BIGINT, {PAPER_DETAILS}"
SUBMISSION_CITATIONS = "submission_id BIGINT, paper_id BIGINT"
PAPER_LINES = "line_id BIGINT, raw_line STRING"
PAIR_LINES = "line_id BIGINT, file_kind STRING, sent_at TIMESTAMP_NTZ, raw_line STRING"
STOP_WORDS = "word STRING"
