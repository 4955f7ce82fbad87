SELECT Id, list_filter(tokens, lambda t: NOT list_contains(['de', 'la', 'que', 'el', 'en', 'y', 'a', 'los', 'se', 'del', 'las', 'un', 'por', 'con', 'no', 'una', 'su', 'para', 'es', 'al', 'lo', 'como'], t)) AS tokens FROM post_tokens
