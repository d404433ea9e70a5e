"""Jobs that relay, replay, archive and audit raw messages from any topic."""
