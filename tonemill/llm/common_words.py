"""Stop words (common function words) by language."""

# The most frequent words of each language, roughly in order of frequency.
_WORDS_BY_FREQUENCY = {
    "en": "the of and to a in is that it for was on with as be by at this are from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}

COMMON_WORDS = {lang: words.split() for lang, words in _WORDS_BY_FREQUENCY.items()}
ALL_COMMON_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})
