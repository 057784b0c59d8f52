"""Column expressions: line grammars, array statistics, path conventions, key-press codes and mute decisions."""
