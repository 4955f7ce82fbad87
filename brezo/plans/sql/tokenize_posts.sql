SELECT Id, tokens FROM post_tokens
