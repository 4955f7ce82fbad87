SELECT sent_id, pos, word, tag FROM tokens
