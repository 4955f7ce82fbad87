"""Regular expressions (Java syntax, as Spark runs them) for the text jobs.

Word characters are Unicode letters, Unicode numbers and the underscore.
``BOUNDARY`` is a word boundary defined on that class (a word character on
exactly one side), which keeps boundaries Unicode-aware whatever the JVM's
own ``\\b`` does.
"""

W = r"[\p{L}\p{N}_]"
NOT_W = r"[^\p{L}\p{N}_]"
BOUNDARY = rf"(?:(?<={W})(?!{W})|(?<!{W})(?={W}))"
DIGIT = r"\p{Nd}"

# Dates: day and month of one or two digits, slash or hyphen, an optional
# two- to four-digit year; or "<day> de <month name> de <year>".
DATE = (
    rf"{DIGIT}{{1,2}}[/-]{DIGIT}{{1,2}}(?:[/-]{DIGIT}{{2,4}})?"
    rf"|{DIGIT}{{1,2}}\s+de\s+{W}+\s+de\s+{DIGIT}{{4}}"
)
# Clock times h:mm with an optional " am", " pm" (dots allowed) or " h",
# bounded by word boundaries on both sides.
TIME = rf"{BOUNDARY}{DIGIT}{{1,2}}:{DIGIT}{{2}}(?: [aApP]\.?[mM]\.?| h)?{BOUNDARY}"
URL = r"https?://\S+"
EMAIL = r"\S+@\S+"
NUMBER = rf"{DIGIT}+(?:[.,]{DIGIT}+)?"
# Acronyms: ASCII capitals and dots between word boundaries, final dot optional.
ACRONYM = rf"{BOUNDARY}[A-Z.]+{BOUNDARY}\.?"
# A word with at most one inner hyphen.
WORD_ONE_HYPHEN = rf"{BOUNDARY}{W}+(?:-{W}+)?{BOUNDARY}"
MENTION = rf"@{W}+"
HASHTAG = rf"#[\p{{L}}\p{{N}}_-]+"
# Emoji blocks: pictographs and transport, regional-indicator flags,
# supplemental symbols, and extended symbols A.
EMOJI = r"[\x{1F300}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}\x{1F900}-\x{1F9FF}\x{1FA70}-\x{1FAFF}]"
SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"
# Punctuation kept as tokens: ellipsis, . , ‘ “ ? ¿ ! ¡ ; : % ( )
PUNCTUATION = r"\.\.\.|[.,‘“?¿!¡;:%()]"

# Ordered tokenizer for Spanish text: the first alternative that matches at
# the leftmost position wins; characters matching none are dropped.
SPANISH_TOKEN = "|".join(
    f"(?:{p})" for p in (
        EMOJI, DATE, TIME, URL, EMAIL, NUMBER, ACRONYM, WORD_ONE_HYPHEN, PUNCTUATION,
        MENTION, HASHTAG,
    )
)

# Model tokens: URL, mention, hashtag, number, word with inner hyphens or
# apostrophes, ellipsis, or any other single non-space character.
POST_TOKEN = "|".join(
    f"(?:{p})" for p in (
        URL, MENTION, HASHTAG, NUMBER, rf"{W}+(?:['-]{W}+)*", r"\.\.\.", r"\S",
    )
)

# Spanish stop words used by the post-cleaning jobs.
SPANISH_STOPWORDS = [
    "de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por",
    "con", "no", "una", "su", "para", "es", "al", "lo", "como",
]
