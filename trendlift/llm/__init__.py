"""Preparing a text corpus for training language models.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Any value may
be null and any row repeated. An operator that returns documents passes further columns through,
and a column that it adds takes the place of one with the same name.

* ``language_id``, ``toxicity``, ``language_model``: learned judgements of a text.
* ``boilerplate``, ``similarity_join``, ``decontamination``: text that also occurs elsewhere.
* ``personal_data``, ``url_filter``: what must not be trained on.
* ``fingerprints``: what changed between two versions of a document.
* ``mixing``: how much of each source the training set takes.
* ``queries``: the operators applied to a folder of tables.

Nothing else in the library depends on this package.
"""
