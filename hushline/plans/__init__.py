"""Jobs over a folder of the project's tables, each ``(spark, tables_dir, ...) -> DataFrame``.

* ``capture``: capture lines: grammars, spectra, marker framing and frame profiles.
* ``training_text``: labelled training text: line table, examples, split, count framing.
* ``models``: scaling, training, sweeps, comparison, saved models, scoring, metrics log.
* ``audio``: decoding, block statistics, segmentation, mixing, spectra and spectrograms.
* ``corpus``: catalogue, labels from key presses, inventory, spectra of labelled clips.
* ``live``: checkpointed streaming jobs for lines, frames, scores, votes and labels.
* ``broadcasts``: review of captured broadcasts: ad breaks and drift from the training material.
* ``recordings``: recorded broadcasts with their ads muted.
* ``folders``: training from a folder of spectrum text or WAV clips instead of tables.

Each module lists its jobs in ``JOBS``; ``python -m hushline --list`` shows them all.
"""
