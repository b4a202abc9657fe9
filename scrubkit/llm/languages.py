"""Function words that show the language of a text."""

# Frequent function words by which languages are told apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with as on be at by this are or from",
    "de": "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "le la les et des est dans que une du pour qui au par sur pas plus avec ce il",
    "es": "el los las y que se del por con para una su al lo como más pero sus es no",
}
