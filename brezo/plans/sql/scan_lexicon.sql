SELECT word, polarity FROM lexicon
