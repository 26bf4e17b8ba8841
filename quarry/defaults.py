"""Constants shared by the jobs: text rules, chunking, index model and wording."""

# Whitespace as Python's str.split()/str.strip() see it: these 29 code points,
# written as a Java regex character-class body (also valid in DuckDB).
WS_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WORD_PATTERN = f"[^{WS_CLASS}]+"
OUTER_WS_PATTERN = f"^[{WS_CLASS}]+|[{WS_CLASS}]+$"
WS_RUN_PATTERN = f"[{WS_CLASS}]+"

# Word windows of the chunker.
CHUNK_SIZE = 800
CHUNK_OVERLAP = 100
# Older ingests (before 2026-02-01) cut files at 512 words with 64 overlap.
LEGACY_CHUNK_SIZE = 512
LEGACY_CHUNK_OVERLAP = 64
LEGACY_CHUNKING_UNTIL = "2026-02-01 00:00:00+00:00"

# The embedding model the index is built with, and its vector width.
INDEX_MODEL_ID = "embed-base-v2"
INDEX_WIDTH = 64

# Retrieval and generation settings of the answer chain.
ANSWER_K = 4
PROBE_K = 3
MAX_TOKENS = 512
TEMPERATURE = 0.1
CONTEXT_SEPARATOR = "\n\n"

# Fixed texts of the chat app and the answer endpoint.
REFUSAL = "I don't have enough information to answer that."
NO_ANSWER = "No answer returned from the endpoint."
HTTP_ERROR_PREFIX = "HTTP error calling endpoint: "
UNEXPECTED_ERROR_PREFIX = "Unexpected error: "

# The grounded-answer prompt; {context} and {question} are filled literally.
PROMPT_TEMPLATE = (
    "You are a helpful assistant. Answer the question using ONLY the provided context.\n"
    'If the answer cannot be found in the context, respond with "I don\'t have enough information to answer that."\n'
    "Do not make up information.\n"
    "\n"
    "Context:\n"
    "{context}\n"
    "\n"
    "Question: {question}\n"
    "\n"
    "Answer:"
)

# Index health states.
STATE_UP_TO_DATE = "ONLINE_NO_PENDING_UPDATE"
STATE_PENDING = "ONLINE_PENDING_UPDATE"

# Preview sizes of the chunk table and of search hits.
PREVIEW_ROWS = 20
PREVIEW_CHARS = 120
SNIPPET_CHARS = 200
