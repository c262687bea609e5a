"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator on a table of documents (or web pages): near
copies by SpotSigs fingerprints, quality scores by co-training, visible page
text, packing into training windows, language identification, exact
deduplication, sharding, BPE encoding, the n-gram Jaccard join and toxicity
scores. ``queries`` applies each of them to a whole table.
"""
