"""Jobs that turn crawled pages and documents into training data.

Each module holds one operator with its own interface and the job that applies
it to a whole table: archives, quality scores, cleaning rules, near-duplicate
groups, main-text extraction, vector search, tokenization, packing, language
model scores and URL filtering.
"""
