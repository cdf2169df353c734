"""Pretrained sentence embedding model loaders for :class:`oddspend.operators.embedding.ModelEncoder`.

Text over a model's maximum sequence length is split into passages whose embeddings are averaged, which avoids
truncation. Model libraries are imported lazily and are only required where the model runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from oddspend.functions.matrices import chunks, normalize_rows
from oddspend.operators.embedding import SentenceModel

MODEL_SETTING = "spark.oddspend.sentenceModel"


@dataclass(frozen=True)
class OnnxModel:
    """An ONNX transformer with mean pooling over token embeddings. Requires onnxruntime and tokenizers.

    ``folder`` must contain ``model.onnx`` and ``tokenizer.json`` and be readable on every executor, for
    example via ``spark-submit --archives``. ``device`` is ``cpu``, ``cuda`` or None to use CUDA if available.
    """

    folder: str
    device: str | None = None
    max_tokens: int = 128

    def __call__(self) -> SentenceModel:
        import onnxruntime
        from tokenizers import Tokenizer

        has_gpu = "CUDAExecutionProvider" in onnxruntime.get_available_providers()
        if self.device == "cuda" and not has_gpu:
            raise RuntimeError(
                "The model was asked to run on CUDA, which this onnxruntime does not offer"
            )
        provider = (
            "CUDAExecutionProvider"
            if has_gpu and self.device != "cpu"
            else "CPUExecutionProvider"
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            str(Path(self.folder, "model.onnx")), options, [provider]
        )
        tokenizer = Tokenizer.from_file(str(Path(self.folder, "tokenizer.json")))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_length = self.max_tokens - tokenizer.num_special_tokens_to_add(False)

        def split_passages(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(max_length)
            encoding = tokenizer.post_process(tokens)
            return [passage.ids for passage in (encoding, *encoding.overflowing)]

        def sum_token_embeddings(batch: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(passage) for passage in batch])
            mask = np.arange(max(1, lengths.max())) < lengths[:, None]
            input_ids = np.zeros(mask.shape, np.int64)
            input_ids[mask] = np.concatenate(batch)
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": input_ids * 0,
            }
            token_embeddings = session.run(
                None, {node.name: inputs[node.name] for node in session.get_inputs()}
            )[0]
            return (token_embeddings * mask[:, :, None]).sum(axis=1)

        return lambda texts: _encode_and_pool(
            [split_passages(text) for text in texts], sum_token_embeddings
        )


@dataclass(frozen=True)
class SentenceTransformerModel:
    """A sentence-transformers model, loaded by name or path."""

    name: str = "all-MiniLM-L6-v2"
    device: str | None = None

    def __call__(self) -> SentenceModel:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "Install sentence-transformers on the executors, or use OnnxModel"
            ) from error

        model = SentenceTransformer(self.name, device=self.device)
        # Leave a margin, since each passage is re-tokenized and has special tokens added.
        max_length = model.max_seq_length - 8

        def split_passages(text: str) -> list[str]:
            tokens = model.tokenizer.tokenize(text)
            if len(tokens) <= max_length:
                return [text]
            return [
                model.tokenizer.convert_tokens_to_string(tokens[span])
                for span in chunks(len(tokens), max_length)
            ]

        def encode_length_weighted(batch: list[str]) -> np.ndarray:
            return model.encode(batch, batch_size=len(batch)) * np.array(
                [[max(1, len(text))] for text in batch]
            )

        return lambda texts: _encode_and_pool(
            [split_passages(text) for text in texts], encode_length_weighted
        )


def load_configured_model(spark: SparkSession) -> OnnxModel:
    model_dir = spark.conf.get(MODEL_SETTING, None)
    if not model_dir:
        raise ValueError(
            f"Set {MODEL_SETTING} to a folder with model.onnx and tokenizer.json"
        )
    return OnnxModel(model_dir)


def _encode_and_pool(
    passages_by_text: list[list], encode: Callable[[list], np.ndarray]
) -> np.ndarray:
    """Return one embedding per text: the L2-normalized sum of its passage embeddings."""
    passages = [
        passage for text_passages in passages_by_text for passage in text_passages
    ]
    vectors = np.vstack(
        [
            encode(passages[batch_slice])
            for batch_slice in chunks(len(passages), len(passages_by_text))
        ]
    )
    counts = np.array([len(text_passages) for text_passages in passages_by_text])
    return normalize_rows(np.add.reduceat(vectors, np.cumsum(counts) - counts))
